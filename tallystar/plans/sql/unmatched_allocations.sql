SELECT raw.client, raw.project, raw.job_role, raw.person, raw.task, raw.start_date, raw.end_date, raw.estimated_hours
FROM all_allocations ANTI JOIN all_entries USING (client, project, person)
