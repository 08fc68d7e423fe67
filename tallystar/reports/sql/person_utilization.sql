SELECT *, CAST(8 * len(list_filter(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY),
                                   lambda day: isodow(day) <= 5)) AS DOUBLE) AS capacity_hours,
       billable_hours / capacity_hours AS utilization,
       rank() OVER (PARTITION BY month_start ORDER BY billable_hours DESC) AS month_rank
FROM (SELECT person, CAST(date_trunc('month', work_date) AS DATE) AS month_start, sum(hours_logged) AS hours_logged,
             coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours
      FROM unique_entries GROUP BY ALL)
