SELECT client, count(*) AS source_rows, coalesce(sum(hours_logged), 0) AS source_hours,
       coalesce(sum(hours_logged) FILTER (fault IS NOT NULL), 0) AS invalid_hours,
       coalesce(sum(hours_logged) FILTER (fault IS NULL AND matches IS NULL), 0) AS unallocated_hours,
       coalesce(sum(hours_logged * (matches - 1)) FILTER (fault IS NULL), 0) AS fanout_hours,
       (SELECT count(*) FROM facts f WHERE f.client = e.client) AS fact_rows,
       (SELECT coalesce(sum(f.hours_logged), 0) FROM facts f WHERE f.client = e.client) AS fact_hours
FROM all_entries e
LEFT JOIN (SELECT client, project, person, count(*) AS matches FROM valid_allocations GROUP BY ALL)
    USING (client, project, person)
GROUP BY e.client
