WITH bookings AS (
    SELECT client, project, person, job_role, start_date, end_date, sum(estimated_hours) AS estimated_hours
    FROM valid_allocations GROUP BY ALL
),
attributed AS (
    SELECT DISTINCT ON (entry_id) entry_id, client, project, person, job_role, start_date, end_date,
           hours_logged AS hours, greatest(start_date - work_date, work_date - end_date, 0) AS distance
    FROM unique_entries JOIN bookings USING (client, project, person)
    WHERE start_date <= end_date
    ORDER BY distance, start_date DESC, end_date, job_role
)
SELECT bookings.*, count(entry_id) AS entry_count, coalesce(sum(hours), 0) AS hours_logged,
       coalesce(sum(hours) FILTER (distance > 0), 0) AS hours_outside,
       CASE WHEN estimated_hours > 0 THEN coalesce(sum(hours), 0) / estimated_hours END AS consumed_share
FROM bookings LEFT JOIN attributed USING (client, project, person, job_role, start_date, end_date)
GROUP BY client, project, person, job_role, start_date, end_date, estimated_hours
