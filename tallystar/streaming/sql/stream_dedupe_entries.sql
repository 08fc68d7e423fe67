SELECT DISTINCT entry_id, client, project, person, task, work_date, hours_logged, note, billable, logged_at
FROM time_entries
