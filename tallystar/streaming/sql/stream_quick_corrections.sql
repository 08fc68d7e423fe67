SELECT DISTINCT c.change_id, entry_id, c.change_type,
       (epoch_us(c.changed_at) - epoch_us(e.logged_at)) // 1000000 AS seconds_after,
       e.hours_logged AS old_hours, c.hours_logged AS new_hours
FROM all_entries e JOIN typed_work c USING (entry_id)
WHERE c.changed_at BETWEEN e.logged_at AND e.logged_at + INTERVAL 24 HOUR
