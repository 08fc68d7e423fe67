SELECT date, dayname(date) AS day_of_week, isodow(date) AS day_of_week_number, day(date) AS day_of_month,
       dayofyear(date) AS day_of_year, weekofyear(date) AS week_of_year, month(date) AS month,
       monthname(date) AS month_name, quarter(date) AS quarter, year(date) AS year, isodow(date) > 5 AS is_weekend,
       count(entry_id) AS entry_count, count(DISTINCT person) AS person_count,
       coalesce(sum(e.hours_logged), 0) AS hours_logged,
       coalesce(sum(e.hours_logged) FILTER (billable), 0) AS billable_hours
FROM calendar LEFT JOIN unique_entries e ON work_date = date
GROUP BY date
