SELECT entry_id, version_no, raw.client, raw.project, raw.person, raw.task, raw.work_date, raw.hours_logged,
       raw.note, raw.billable, valid_from, valid_to, valid_to IS NULL AS is_current
FROM entry_versions
