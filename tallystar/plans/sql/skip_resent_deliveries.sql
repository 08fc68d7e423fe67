SELECT delivery_id, first_value(delivery_id) OVER (alike ORDER BY received_at, delivery_id) AS original_id,
       original_id <> delivery_id AS is_resend, count(*) OVER alike AS copies
FROM deliveries
WINDOW alike AS (PARTITION BY allocations_csv, entries_csv)
