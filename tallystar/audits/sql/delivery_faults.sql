WITH bad_files AS (
    SELECT delivery_id, file_kind, CAST(NULL AS BIGINT) AS record_no,
           CASE WHEN is_readable THEN 'missing_column' ELSE 'unreadable_file' END AS fault
    FROM file_headers WHERE NOT is_readable OR len(absent) > 0
),
records AS (
    SELECT *, v[1] AS client, v[2] AS project, v[list_position(required, 'Name')] AS person,
           CASE WHEN client || project || person IS NOT NULL
                THEN count(DISTINCT file_kind) OVER (PARTITION BY delivery_id, client, project, person) = 2
           END AS is_matched
    FROM file_records ANTI JOIN bad_files USING (delivery_id)
),
cells AS (
    SELECT delivery_id, file_kind, record_no, is_matched, unnest(required) AS column_name, unnest(v) AS value
    FROM records
)
SELECT * FROM bad_files
UNION ALL BY NAME
SELECT delivery_id, file_kind, record_no, 'unmatched_allocation' AS fault
FROM records WHERE file_kind = 'allocations' AND NOT is_matched
UNION ALL BY NAME
SELECT delivery_id, file_kind, record_no, 'missing_name' AS fault, column_name
FROM cells
WHERE value IS NULL AND CASE file_kind WHEN 'entries' THEN column_name = 'Task'
                                       ELSE column_name IN ('Client', 'Project', 'Role', 'Name') END
UNION ALL BY NAME
SELECT delivery_id, file_kind, record_no, 'bad_value' AS fault, column_name, value
FROM cells LEFT JOIN readings ON text = value
WHERE (file_kind = 'allocations' OR is_matched)
  AND CASE WHEN column_name LIKE '%Date' THEN day IS NULL
           WHEN column_name = 'Hours' THEN number IS NULL
           WHEN column_name = 'Estimated Hours' THEN number IS NULL AND value IS NOT NULL
           WHEN column_name = 'Billable' THEN coalesce(value, '') NOT IN ('Yes', 'No') END
