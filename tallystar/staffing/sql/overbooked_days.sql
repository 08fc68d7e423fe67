SELECT person, date AS plan_date, sum(hours) AS planned_hours, count(*) AS allocation_rows,
       count(DISTINCT (client, project)) AS project_count
FROM planned_days GROUP BY ALL HAVING sum(hours) > 8.000001
