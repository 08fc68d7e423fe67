SELECT entry_id, client, hours_logged, count(*) OVER (PARTITION BY client) AS client_entries,
       client_entries / ceil(client_entries / 20) AS sample_weight
FROM unique_entries
WHERE billable
QUALIFY row_number() OVER (PARTITION BY client ORDER BY sha256(CAST(entry_id AS VARCHAR))[:15], entry_id)
        <= ceil(client_entries / 20)
