SELECT entry_id, first_value(entry_id) OVER twins AS original_entry_id, hours_logged,
       (epoch_us(logged_at) - epoch_us(first_value(logged_at) OVER twins)) // 1000000 AS seconds_after
FROM unique_entries
WINDOW twins AS (PARTITION BY client, project, person, task, work_date, hours_logged, billable, note
                 ORDER BY logged_at, entry_id)
QUALIFY entry_id <> original_entry_id
