SELECT work_tracking_id, client_id, project_id, person_id, role_id, task_id, date, task_note, hours_logged,
       estimated_hours, billable, start_date, end_date
FROM facts
