SELECT client, work_date, count(*) AS entry_count, sum(hours_logged) AS hours_logged,
       coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours, max(logged_at) AS last_logged_at
FROM unique_entries GROUP BY ALL
