SELECT *, CASE WHEN client NOT IN (SELECT client FROM valid_allocations) THEN 'unknown_client'
               WHEN [client, project] NOT IN (SELECT [client, project] FROM valid_allocations) THEN 'unknown_project'
               WHEN person NOT IN (SELECT person FROM valid_allocations) THEN 'unknown_person'
               ELSE 'not_staffed' END AS cause
FROM (SELECT client, project, person, count(*) AS entry_rows, sum(hours_logged) AS hours_logged,
             coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours,
             min(work_date) AS first_date, max(work_date) AS last_date
      FROM valid_entries ANTI JOIN valid_allocations USING (client, project, person)
      GROUP BY ALL)
