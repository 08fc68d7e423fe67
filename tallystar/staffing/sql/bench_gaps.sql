WITH bookings AS (SELECT DISTINCT person, start_date, end_date FROM valid_allocations WHERE start_date <= end_date),
gaps AS (
    SELECT a.person, a.end_date + 1 AS first_idle_date, min(b.start_date) - 1 AS last_idle_date
    FROM bookings a JOIN bookings b ON b.person = a.person AND b.end_date > a.end_date
    GROUP BY ALL
)
SELECT *, len(list_filter(generate_series(first_idle_date, last_idle_date, INTERVAL 1 DAY),
                          lambda day: isodow(day) <= 5)) AS working_days
FROM gaps WHERE working_days > 0
