SELECT entry_id, work_date AS date, dayname(work_date) AS day_of_week, isodow(work_date) AS day_of_week_number,
       day(work_date) AS day_of_month, dayofyear(work_date) AS day_of_year, weekofyear(work_date) AS week_of_year,
       month(work_date) AS month, monthname(work_date) AS month_name, quarter(work_date) AS quarter,
       year(work_date) AS year, isodow(work_date) > 5 AS is_weekend
FROM all_entries
