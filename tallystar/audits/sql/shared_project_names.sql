SELECT project, client, project_id, count(*) OVER same_name AS client_count, hours_logged,
       sum(hours_logged) OVER same_name AS merged_hours
FROM (SELECT project, client, project_id, sum(hours_logged) AS hours_logged FROM facts GROUP BY ALL)
WINDOW same_name AS (PARTITION BY project)
QUALIFY client_count > 1
