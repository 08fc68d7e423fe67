SELECT sha256(task)[:15] AS task_id, task AS task_name, min(logged_at) AS first_logged_at,
       max(logged_at) AS last_logged_at
FROM all_entries WHERE task IS NOT NULL GROUP BY ALL
