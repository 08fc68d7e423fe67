SELECT DISTINCT ON (entry_id) entry_id, hours_logged, job_role, start_date, end_date,
       CASE WHEN job_role IS NOT NULL THEN greatest(start_date - work_date, work_date - end_date, 0) END
           AS days_outside,
       CASE WHEN job_role IS NULL THEN 'unallocated' WHEN work_date < start_date THEN 'before_start'
            WHEN work_date > end_date THEN 'after_end' ELSE 'inside' END AS placement
FROM unique_entries
LEFT JOIN (SELECT * FROM valid_allocations WHERE start_date <= end_date) USING (client, project, person)
ORDER BY entry_id, days_outside, start_date DESC, end_date, job_role
