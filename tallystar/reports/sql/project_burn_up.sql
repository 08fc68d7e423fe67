WITH burned AS (
    SELECT client, project, work_date, day_hours,
           sum(day_hours) OVER (PARTITION BY client, project ORDER BY work_date) AS cumulative_hours,
           budget_hours, budget_hours - cumulative_hours AS remaining_hours
    FROM (SELECT client, project, work_date, sum(hours_logged) AS day_hours FROM unique_entries GROUP BY ALL)
    LEFT JOIN (SELECT client, project, sum(estimated_hours) AS budget_hours FROM valid_allocations GROUP BY ALL)
        USING (client, project)
)
SELECT *, work_date IS NOT DISTINCT FROM min(work_date) FILTER (remaining_hours < 0) OVER (PARTITION BY client, project)
              AS first_overrun
FROM burned
