WITH active AS (
    SELECT DISTINCT client, CAST(date_trunc('month', work_date) AS DATE) AS month_start
    FROM valid_entries JOIN calendar ON date = work_date WHERE billable
),
cohorts AS (
    SELECT client, min(month_start) AS cohort_start, count(*) OVER (PARTITION BY min(month_start)) AS cohort_clients
    FROM active GROUP BY client
)
SELECT cohort_start, date_diff('month', cohort_start, month_start) AS months_since, cohort_clients,
       count(*) AS active_clients, count(*) / cohort_clients AS retention
FROM active JOIN cohorts USING (client)
GROUP BY cohort_start, months_since, cohort_clients
