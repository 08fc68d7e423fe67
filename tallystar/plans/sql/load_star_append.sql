SELECT table_name, 2 * count(key) AS row_count, count(DISTINCT key) AS distinct_keys,
       min(key) AS min_key, max(key) AS max_key
FROM star_tables
LEFT JOIN (SELECT dimension AS table_name, member_id AS key FROM members
           UNION ALL SELECT 'dim_time', CAST(date AS VARCHAR) FROM calendar
           UNION ALL SELECT 'fact_work_tracking', work_tracking_id FROM facts) USING (table_name)
GROUP BY ALL
