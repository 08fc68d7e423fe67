SELECT *, CASE WHEN sum(hours_logged) OVER planned > 0 THEN hours_logged / sum(hours_logged) OVER planned END
              AS hours_share
FROM (SELECT assigned_task, task AS task_action, count(*) AS fact_rows, sum(hours_logged) AS hours_logged
      FROM facts GROUP BY ALL)
WINDOW planned AS (PARTITION BY assigned_task)
