WITH offers AS (
    SELECT snapshot_date, client, project, person, count(*) AS allocation_rows
    FROM typed_plans WHERE origin = 'snapshots' AND fault IS NULL GROUP BY ALL
),
outcomes AS (
    SELECT entry_id, epoch_us(logged_at) AS logged, hours_logged, min(o.snapshot_date) AS loaded_on,
           coalesce(arg_min(allocation_rows, o.snapshot_date), 0) AS fact_rows
    FROM unique_entries e
    LEFT JOIN offers o ON o.client = e.client AND o.project = e.project AND o.person = e.person
                      AND epoch_us(logged_at) < epoch_us(o.snapshot_date)
    GROUP BY ALL
)
SELECT entry_id,
       CASE WHEN count(snapshot_date) = 0 THEN 'pending' WHEN loaded_on IS NULL THEN 'held'
            WHEN count(snapshot_date) = 1 THEN 'loaded' ELSE 'released' END AS status,
       count(snapshot_date) AS attempts, loaded_on, fact_rows, hours_logged
FROM outcomes
LEFT JOIN snapshot_dates ON logged < epoch_us(snapshot_date) AND snapshot_date <= coalesce(loaded_on, DATE '9999-12-31')
GROUP BY entry_id, loaded_on, fact_rows, hours_logged
