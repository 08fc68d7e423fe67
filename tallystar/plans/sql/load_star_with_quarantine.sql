SELECT 'time_entries' AS source_table, entry_id, raw.client, raw.project, raw.person,
       coalesce(fault, 'unmatched') AS reason
FROM all_entries e
WHERE fault IS NOT NULL OR NOT EXISTS (
    FROM valid_allocations a WHERE a.client = e.client AND a.project = e.project AND a.person = e.person)
UNION ALL
SELECT 'allocations', NULL, raw.client, raw.project, raw.person, coalesce(fault, 'unmatched')
FROM all_allocations a
WHERE fault IS NOT NULL OR NOT EXISTS (
    FROM valid_entries e WHERE a.client = e.client AND a.project = e.project AND a.person = e.person)
