SELECT client, project, person, allocation_rows, role_count, entry_rows, allocation_rows * entry_rows AS fact_rows,
       hours_logged, hours_logged * (allocation_rows - 1) AS excess_hours
FROM (SELECT client, project, person, count(*) AS allocation_rows, count(DISTINCT job_role) AS role_count
      FROM valid_allocations GROUP BY ALL HAVING count(*) > 1)
JOIN (SELECT client, project, person, count(*) AS entry_rows, sum(hours_logged) AS hours_logged
      FROM valid_entries GROUP BY ALL) USING (client, project, person)
