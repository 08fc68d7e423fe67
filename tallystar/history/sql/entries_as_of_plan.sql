SELECT entry_id, work_date, snapshot_date, count(job_role) > 0 AS was_planned,
       sum(estimated_hours) AS estimated_hours, max(end_date) AS planned_end
FROM (SELECT *, (SELECT max(snapshot_no) FROM snapshot_dates WHERE snapshot_date <= work_date) AS snapshot_no
      FROM unique_entries)
LEFT JOIN snapshot_dates USING (snapshot_no)
LEFT JOIN plan_lines USING (snapshot_no, client, project, person)
GROUP BY ALL
