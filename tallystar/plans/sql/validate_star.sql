WITH cells AS (
    SELECT unnest(['role_id', 'task_id', 'date', 'hours_logged', 'billable', 'start_date', 'end_date',
                   'estimated_hours']) AS column_name,
           unnest([a.raw.job_role, e.raw.task, e.raw.work_date, e.raw.hours_logged, e.raw.billable,
                   a.raw.start_date, a.raw.end_date, a.raw.estimated_hours]) AS text,
           unnest([false, false, work_date IS NULL, hours_logged IS NULL, billable IS NULL,
                   start_date IS NULL, end_date IS NULL, estimated_hours IS NULL]) AS has_no_value
    FROM all_allocations a JOIN all_entries e USING (client, project, person)
),
faults AS (
    SELECT column_name,
           CASE WHEN text IS NULL OR text IN (FROM null_tokens) THEN 'not_null' WHEN has_no_value THEN 'type' END
               AS check_name
    FROM cells
),
checks AS (
    SELECT unnest(['role_id', 'task_id', 'date', 'hours_logged', 'billable', 'start_date', 'end_date']) AS column_name,
           'not_null' AS check_name
    UNION ALL
    SELECT unnest(['date', 'hours_logged', 'estimated_hours', 'billable', 'start_date', 'end_date']), 'type'
)
SELECT 'fact_work_tracking' AS table_name, column_name, check_name, count(faults.check_name) AS violations
FROM checks LEFT JOIN faults USING (column_name, check_name) GROUP BY ALL
UNION ALL SELECT 'fact_work_tracking', 'work_tracking_id', 'unmatched', count(*)
          FROM all_allocations ANTI JOIN all_entries USING (client, project, person)
UNION ALL SELECT 'dim_clients', 'client_name', 'not_null', count(*) FROM all_allocations WHERE client IS NULL
UNION ALL SELECT 'dim_projects', 'project_name', 'not_null', count(*) FROM all_allocations WHERE project IS NULL
UNION ALL SELECT 'dim_roles', 'role_name', 'not_null', count(*) FROM all_allocations WHERE job_role IS NULL
UNION ALL SELECT 'dim_persons', 'person_name', 'not_null', count(*) FROM all_allocations WHERE person IS NULL
UNION ALL SELECT 'dim_tasks', 'task_name', 'not_null', count(*) FROM all_entries WHERE task IS NULL
