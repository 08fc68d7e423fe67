SELECT member_id AS task_id, member_name AS task_name FROM members WHERE dimension = 'dim_tasks'
