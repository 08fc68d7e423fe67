SELECT DISTINCT ON (client, project, person, threshold_percent)
       client, project, person, threshold_percent, entry_id, logged_at, running_hours, budget_hours
FROM (SELECT *, sum(hours_logged) OVER (PARTITION BY client, project, person ORDER BY logged_at, entry_id)
                    AS running_hours
      FROM unique_entries)
JOIN (SELECT client, project, person, sum(estimated_hours) AS budget_hours FROM valid_allocations GROUP BY ALL)
    USING (client, project, person),
(SELECT CAST(unnest([75, 100]) AS BIGINT) AS threshold_percent)
WHERE budget_hours > 0 AND 100 * running_hours >= threshold_percent * budget_hours
ORDER BY logged_at, entry_id
