SELECT delivery_id, status, count(work_tracking_id) AS fact_rows, count(DISTINCT work_tracking_id) AS distinct_keys,
       coalesce(sum(hours_logged), 0) AS hours_logged
FROM verdicts LEFT JOIN all_facts USING (delivery_id)
GROUP BY ALL
