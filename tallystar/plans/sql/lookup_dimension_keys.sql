SELECT entry_id,
       (SELECT member_id FROM members WHERE dimension = 'dim_clients' AND member_name = client) AS client_id,
       (SELECT member_id FROM members WHERE dimension = 'dim_projects' AND member_name = project) AS project_id,
       (SELECT member_id FROM members WHERE dimension = 'dim_persons' AND member_name = person) AS person_id,
       (SELECT member_id FROM members WHERE dimension = 'dim_tasks' AND member_name = task) AS task_id
FROM all_entries
