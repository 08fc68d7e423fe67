SELECT client, project, person, estimated_hours, coalesce(hours, 0) AS hours_logged,
       coalesce(hours, 0) - estimated_hours AS variance_hours,
       CASE WHEN a.client IS NULL THEN 'unplanned' WHEN e.client IS NULL THEN 'not_started'
            WHEN estimated_hours IS NULL THEN 'no_estimate' WHEN hours > estimated_hours THEN 'over'
            ELSE 'within' END AS status
FROM (SELECT client, project, person, sum(estimated_hours) AS estimated_hours FROM valid_allocations GROUP BY ALL) a
FULL JOIN (SELECT client, project, person, sum(hours_logged) AS hours FROM unique_entries GROUP BY ALL) e
    USING (client, project, person)
