SELECT entry_id, raw.client, raw.project, raw.person, raw.task, raw.work_date, raw.hours_logged, raw.note,
       raw.billable, valid_from AS version_at
FROM current_entries
