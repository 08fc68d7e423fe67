WITH days AS (
    SELECT person, work_date, sum(hours_logged) AS day_hours,
           work_date - CAST(row_number() OVER (PARTITION BY person ORDER BY work_date) AS INTEGER) AS streak
    FROM unique_entries GROUP BY person, work_date
)
SELECT person, work_date, day_hours,
       sum(day_hours) OVER (over_time RANGE INTERVAL 6 DAY PRECEDING) AS hours_7d,
       sum(day_hours) OVER (over_time RANGE INTERVAL 27 DAY PRECEDING) AS hours_28d,
       row_number() OVER (PARTITION BY person, streak ORDER BY work_date) AS streak_days
FROM days
WINDOW over_time AS (PARTITION BY person ORDER BY work_date)
