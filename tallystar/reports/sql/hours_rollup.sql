SELECT CAST(3 - bit_count(grouping(client, project, task)) AS BIGINT) AS depth, client, project, task,
       count(*) AS fact_rows, count(DISTINCT person) AS person_count,
       coalesce(sum(hours_logged), 0) AS hours_logged,
       coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours
FROM facts GROUP BY ROLLUP (client, project, task)
