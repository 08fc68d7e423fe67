WITH stored AS (
    SELECT dimension, member_id AS key FROM members
    UNION ALL SELECT 'dim_time', CAST(date AS VARCHAR) FROM calendar
),
used AS (
    SELECT unnest(['dim_clients', 'dim_projects', 'dim_persons', 'dim_roles', 'dim_tasks', 'dim_time']) AS dimension,
           unnest([client_id, project_id, person_id, role_id, task_id, CAST(date AS VARCHAR)]) AS key
    FROM facts
),
unused AS (SELECT * FROM stored ANTI JOIN used USING (dimension, key)),
orphans AS (SELECT * FROM used ANTI JOIN stored USING (dimension, key))
SELECT table_name AS dimension,
       (SELECT count(*) FROM stored s WHERE s.dimension = table_name) AS member_rows,
       (SELECT count(*) FROM unused u WHERE u.dimension = table_name) AS unused_members,
       (SELECT count(*) FROM orphans o WHERE o.dimension = table_name) AS orphan_rows,
       (SELECT count(DISTINCT key) FROM orphans o WHERE o.dimension = table_name) AS orphan_values
FROM star_tables WHERE table_name <> 'fact_work_tracking'
