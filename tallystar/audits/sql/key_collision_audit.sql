WITH widths AS (SELECT CAST(unnest([6, 8, 10, 15, 64]) AS BIGINT) AS key_width),
keys AS (
    SELECT table_name, key_width, left(sha256(key_text), key_width) AS key, count(*) AS texts
    FROM (SELECT dimension AS table_name, member_name AS key_text FROM members
          UNION SELECT 'fact_work_tracking', key_text FROM facts), widths
    GROUP BY ALL
)
SELECT table_name, key_width, CAST(coalesce(sum(texts), 0) AS BIGINT) AS distinct_texts,
       count(key) AS distinct_keys, count(key) FILTER (texts > 1) AS colliding_keys
FROM (SELECT * FROM star_tables, widths WHERE table_name <> 'dim_time')
LEFT JOIN keys USING (table_name, key_width)
GROUP BY ALL
