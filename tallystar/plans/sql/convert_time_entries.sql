SELECT entry_id, work_date, strftime(work_date, '%Y-%m-%d') AS iso_date, hours_logged, billable,
       CAST(IF(work_date IS NULL AND raw.work_date NOT IN (FROM null_tokens), 1, 0)
          + IF(hours_logged IS NULL AND raw.hours_logged NOT IN (FROM null_tokens), 1, 0)
          + IF(billable IS NULL AND raw.billable NOT IN (FROM null_tokens), 1, 0) AS BIGINT) AS unreadable_values
FROM all_entries
