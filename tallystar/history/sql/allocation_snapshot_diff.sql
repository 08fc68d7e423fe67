SELECT snapshot_date, client, project, person, job_role,
       CASE WHEN o.start_date IS NULL THEN 'added' WHEN n.start_date IS NULL THEN 'removed' ELSE 'changed' END
           AS change_kind,
       o.start_date AS old_start_date, n.start_date AS new_start_date,
       o.end_date AS old_end_date, n.end_date AS new_end_date,
       o.estimated_hours AS old_estimated_hours, n.estimated_hours AS new_estimated_hours
FROM (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM plan_lines) o
FULL JOIN plan_lines n USING (snapshot_no, client, project, person, job_role)
JOIN (SELECT snapshot_date, snapshot_no AS later_no FROM snapshot_dates) ON later_no = snapshot_no
WHERE later_no > 1
  AND (o.start_date IS DISTINCT FROM n.start_date OR o.end_date IS DISTINCT FROM n.end_date
       OR o.estimated_hours IS DISTINCT FROM n.estimated_hours)
