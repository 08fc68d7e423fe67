SELECT client, project, planned_first, planned_last, min(work_date) AS worked_first, max(work_date) AS worked_last,
       max(work_date) - planned_last AS slip_days,
       coalesce(sum(hours_logged) FILTER (work_date > planned_last), 0) AS hours_after_plan
FROM (SELECT client, project, min(start_date) AS planned_first, max(end_date) AS planned_last
      FROM valid_allocations GROUP BY ALL)
LEFT JOIN (SELECT * FROM unique_entries JOIN calendar ON date = work_date) USING (client, project)
GROUP BY client, project, planned_first, planned_last
