WITH judged AS (
    SELECT *, bool_or(year(date) BETWEEN 2025 AND 2030) OVER (PARTITION BY person) OR person = 'Former Staff' AS stays
    FROM facts
),
renamed AS (
    SELECT *, CASE WHEN stays THEN person ELSE 'Former Staff' END AS person_name, sha256(person_name)[:15] AS new_id
    FROM judged
)
SELECT sha256(client_id || project_id || task_id || role_id || new_id || strftime(date, '%Y-%m-%d'))[:15]
           AS work_tracking_id,
       client_id, project_id, new_id AS person_id, role_id, task_id, date,
       CASE WHEN stays THEN task_note END AS task_note,
       hours_logged, estimated_hours, billable, start_date, end_date, person_name
FROM renamed
