WITH RECURSIVE weeks AS (
    SELECT person, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(hours) AS hours
    FROM planned_days GROUP BY ALL
),
carried AS (
    SELECT person, min(week_start) - 7 AS week_start, CAST(NULL AS DOUBLE) AS planned_hours,
           CAST(0 AS DOUBLE) AS backlog_hours, max(week_start) AS last_week
    FROM weeks GROUP BY person
    UNION ALL
    SELECT c.person, c.week_start + 7, coalesce(hours, 0),
           IF(backlog_hours + coalesce(hours, 0) - 40 < 0.000001, 0, backlog_hours + coalesce(hours, 0) - 40),
           last_week
    FROM carried c LEFT JOIN weeks w ON w.person = c.person AND w.week_start = c.week_start + 7
    WHERE c.week_start < last_week
)
SELECT person, week_start, planned_hours, backlog_hours FROM carried WHERE planned_hours IS NOT NULL
