WITH active AS (
    SELECT client, CAST(date_trunc('month', work_date) AS DATE) AS month_start, sum(hours_logged) AS hours
    FROM unique_entries JOIN calendar ON date = work_date GROUP BY ALL
),
months AS (
    SELECT client, month_start, coalesce(hours, 0) AS hours_logged
    FROM (SELECT client,
                 CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
          FROM active GROUP BY client)
    LEFT JOIN active USING (client, month_start)
)
SELECT *, hours_logged - lag(hours_logged) OVER over_time AS month_change,
       hours_logged - lag(hours_logged, 12) OVER over_time AS year_change,
       sum(hours_logged) OVER (PARTITION BY client, year(month_start) ORDER BY month_start) AS year_to_date_hours
FROM months
WINDOW over_time AS (PARTITION BY client ORDER BY month_start)
