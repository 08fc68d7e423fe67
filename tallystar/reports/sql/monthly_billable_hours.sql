SELECT client, project, CAST(date_trunc('month', work_date) AS DATE) AS month_start,
       coalesce(sum(hours_logged) FILTER (billable), 0) AS billable_hours,
       coalesce(sum(hours_logged) FILTER (NOT billable), 0) AS non_billable_hours,
       CASE WHEN sum(hours_logged) > 0 THEN billable_hours / sum(hours_logged) END AS billable_share,
       count(*) AS entry_count, count(DISTINCT person) AS person_count
FROM unique_entries SEMI JOIN valid_allocations USING (client, project, person)
GROUP BY client, project, month_start
