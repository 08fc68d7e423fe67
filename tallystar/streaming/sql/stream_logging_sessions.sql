WITH paused AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY person ORDER BY logged_at) AS pause
    FROM unique_entries
)
SELECT person, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at, count(*) AS entry_count,
       sum(hours_logged) AS hours_logged, count(DISTINCT work_date) AS work_days
FROM (SELECT *, count(*) FILTER (pause > 30 * 60 * 1000000) OVER (PARTITION BY person ORDER BY logged_at) AS sitting
      FROM paused)
GROUP BY person, sitting
