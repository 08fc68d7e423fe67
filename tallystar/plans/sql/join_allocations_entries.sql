SELECT client, project, person, job_role, a.task AS assigned_task, entry_id, e.task AS task_action
FROM all_allocations a LEFT JOIN all_entries e USING (client, project, person)
