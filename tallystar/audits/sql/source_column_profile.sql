WITH profiled AS (
    SELECT 'allocations' AS table_name,
           ['client', 'project', 'job_role', 'person', 'task', 'start_date', 'end_date', 'estimated_hours'] AS names
    UNION ALL
    SELECT 'time_entries', ['client', 'project', 'person', 'task', 'work_date', 'hours_logged', 'note', 'billable']
),
cells AS (
    SELECT table_name, column_name, CASE WHEN cell NOT IN (FROM null_tokens) THEN cell END AS text
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(texts) AS cell
          FROM profiled JOIN (
              SELECT 'allocations' AS table_name,
                     [client, project, job_role, person, task, start_date, end_date, estimated_hours] AS texts
              FROM allocations
              UNION ALL
              SELECT 'time_entries', [client, project, person, task, work_date, hours_logged, note, billable]
              FROM time_entries) USING (table_name))
),
examined AS (
    SELECT cells.*, count(text) OVER (PARTITION BY table_name, column_name, text) AS alike,
           CASE WHEN column_name LIKE '%date' THEN day IS NULL
                WHEN column_name LIKE '%hours%' THEN number IS NULL
                WHEN column_name = 'billable' THEN text NOT IN ('Yes', 'No') END AS has_no_value
    FROM cells LEFT JOIN readings USING (text)
)
SELECT table_name, column_name, count(alike) AS row_count, count(alike) - count(text) AS missing_rows,
       count(text) FILTER (has_no_value) AS unreadable_rows, count(DISTINCT text) AS distinct_values,
       max(length(text)) AS max_length, first(text ORDER BY alike DESC, text) AS top_value,
       coalesce(max(alike), 0) AS top_rows
FROM (SELECT table_name, unnest(names) AS column_name FROM profiled)
LEFT JOIN examined USING (table_name, column_name)
GROUP BY ALL
