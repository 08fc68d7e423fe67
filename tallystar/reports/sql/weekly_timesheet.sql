SELECT person, CAST(date_trunc('week', work_date) AS DATE) AS week_start,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 1), 0) AS mon_hours,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 2), 0) AS tue_hours,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 3), 0) AS wed_hours,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 4), 0) AS thu_hours,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 5), 0) AS fri_hours,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 6), 0) AS sat_hours,
       coalesce(sum(hours_logged) FILTER (isodow(work_date) = 7), 0) AS sun_hours,
       sum(hours_logged) AS total_hours, greatest(sum(hours_logged) - 40, 0) AS overtime_hours
FROM unique_entries GROUP BY ALL
