SELECT client, project, count(*) AS entry_count, sum(hours_logged) AS hours_logged,
       coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours
FROM current_entries WHERE fault IS NULL GROUP BY ALL
