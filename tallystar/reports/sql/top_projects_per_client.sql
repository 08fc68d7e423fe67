SELECT client, row_number() OVER (own ORDER BY hours_logged DESC, project) AS project_rank, project, hours_logged,
       CASE WHEN sum(hours_logged) OVER own > 0 THEN hours_logged / sum(hours_logged) OVER own END AS client_share
FROM (SELECT client, project, sum(hours_logged) AS hours_logged FROM unique_entries GROUP BY ALL)
WINDOW own AS (PARTITION BY client)
QUALIFY project_rank <= 3
