SELECT delivery_id, status, (SELECT count(*) FROM all_facts f WHERE f.delivery_id = v.delivery_id) AS fact_rows
FROM verdicts v
