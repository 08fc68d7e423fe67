SELECT client, project, job_role, person, task, start_date, end_date, estimated_hours,
       CAST(IF(start_date IS NULL AND raw.start_date NOT IN (FROM null_tokens), 1, 0)
          + IF(end_date IS NULL AND raw.end_date NOT IN (FROM null_tokens), 1, 0)
          + IF(estimated_hours IS NULL AND raw.estimated_hours NOT IN (FROM null_tokens), 1, 0) AS BIGINT)
           AS unreadable_values
FROM all_allocations
