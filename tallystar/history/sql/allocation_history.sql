WITH runs AS (
    SELECT * EXCLUDE (snapshot_no), min(snapshot_no) AS first_no, max(snapshot_no) AS last_no
    FROM (SELECT *, snapshot_no - row_number() OVER (
                     PARTITION BY client, project, person, job_role, start_date, end_date, estimated_hours
                     ORDER BY snapshot_no) AS run
          FROM plan_lines)
    GROUP BY ALL
)
SELECT client, project, person, job_role,
       (SELECT snapshot_date FROM snapshot_dates WHERE snapshot_no = first_no) AS valid_from,
       (SELECT snapshot_date FROM snapshot_dates WHERE snapshot_no = last_no + 1) AS valid_to,
       start_date, end_date, estimated_hours
FROM runs
