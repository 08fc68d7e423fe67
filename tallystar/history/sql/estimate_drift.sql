WITH old AS (SELECT DISTINCT ON (client, project, person, job_role) * FROM plan_lines ORDER BY snapshot_no),
     new AS (SELECT DISTINCT ON (client, project, person, job_role) * FROM plan_lines ORDER BY snapshot_no DESC)
SELECT client, project, count(*) AS line_count,
       count(*) FILTER (old.start_date <> new.start_date OR old.end_date <> new.end_date
                        OR old.estimated_hours IS DISTINCT FROM new.estimated_hours) AS revised_lines,
       coalesce(sum(old.estimated_hours) FILTER (new.estimated_hours IS NOT NULL), 0) AS first_estimated_hours,
       coalesce(sum(new.estimated_hours) FILTER (old.estimated_hours IS NOT NULL), 0) AS last_estimated_hours,
       CASE WHEN first_estimated_hours > 0 THEN last_estimated_hours / first_estimated_hours - 1 END AS growth,
       max(new.end_date - old.end_date) AS max_delay_days
FROM old JOIN new USING (client, project, person, job_role)
GROUP BY client, project
