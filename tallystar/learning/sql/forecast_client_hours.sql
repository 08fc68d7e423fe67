WITH weekly AS (
    SELECT client, (work_date - DATE '2025-06-30') // 7 AS week, sum(hours_logged) AS hours
    FROM unique_entries WHERE work_date BETWEEN DATE '2025-06-30' AND DATE '2025-12-28' GROUP BY ALL
),
lines AS (
    SELECT client, regr_slope(coalesce(hours, 0), week) AS slope, regr_intercept(coalesce(hours, 0), week) AS intercept
    FROM (SELECT DISTINCT client, weeks.week FROM weekly, range(26) AS weeks(week))
    LEFT JOIN weekly USING (client, week)
    GROUP BY client
)
SELECT client, DATE '2025-06-30' + CAST(7 * week AS INTEGER) AS week_start, slope AS weekly_slope,
       greatest(intercept + slope * week, 0) AS forecast_hours
FROM lines, range(26, 30) AS weeks(week)
