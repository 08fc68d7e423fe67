SELECT job_role, quarter_start, is_weekend, count(*) AS fact_rows, sum(hours_logged) AS hours_logged,
       coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours
FROM (SELECT *, CAST(date_trunc('quarter', date) AS DATE) AS quarter_start, isodow(date) > 5 AS is_weekend
      FROM facts JOIN calendar USING (date))
GROUP BY CUBE (job_role, quarter_start, is_weekend)
HAVING count(*) > 0
