SELECT dimension, sha256(member_name)[:15] AS member_id, member_name,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT delivery_id, unnest(['dim_clients', 'dim_projects', 'dim_roles', 'dim_persons']) AS dimension,
             unnest([client, project, job_role, person]) AS member_name FROM delivered_allocations
      UNION ALL SELECT delivery_id, 'dim_tasks', task FROM delivered_entries)
JOIN verdicts USING (delivery_id)
WHERE status = 'ok'
GROUP BY ALL
