SELECT client, project, CAST(date_trunc('week', date) AS DATE) AS week_start,
       coalesce(sum(hours), 0) AS planned_hours, coalesce(sum(hours_logged), 0) AS hours_logged
FROM (SELECT * FROM planned_days
      UNION ALL BY NAME
      SELECT client, project, date, hours_logged FROM unique_entries JOIN calendar ON date = work_date)
GROUP BY ALL
