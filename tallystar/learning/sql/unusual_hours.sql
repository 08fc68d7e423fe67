SELECT entry_id, task, hours_logged, median_hours,
       (hours_logged - median_hours)
           / greatest(median(abs(hours_logged - median_hours)) OVER (PARTITION BY task), 0.25) AS deviation
FROM unique_entries
JOIN (SELECT task, median(hours_logged) AS median_hours FROM unique_entries GROUP BY task HAVING count(*) >= 30)
    USING (task)
QUALIFY abs(deviation) > 8
