WITH accepted AS (
    SELECT delivery_id, month(make_timestamp(epoch_us(received_at))) % 3 <> 0 AS stays FROM verdicts WHERE status = 'ok'
),
mentions AS (
    SELECT delivery_id, unnest(['dim_clients', 'dim_projects', 'dim_roles', 'dim_persons']) AS dimension,
           unnest([client, project, job_role, person]) AS member_name, NULL AS fact_hours FROM delivered_allocations
    UNION ALL SELECT delivery_id, 'dim_tasks', task, NULL FROM delivered_entries
    UNION ALL SELECT delivery_id, unnest(['dim_clients', 'dim_projects', 'dim_roles', 'dim_persons', 'dim_tasks']),
                     unnest([client, project, job_role, person, task]), hours_logged
              FROM all_facts WHERE basis = 'delivered'
)
SELECT dimension, member_name, sha256(member_name)[:15] AS member_id, NOT bool_or(stays) AS removed,
       count(fact_hours) AS rows_before, count(fact_hours) FILTER (stays) AS rows_after,
       coalesce(sum(fact_hours) FILTER (stays), 0) AS hours_after
FROM mentions JOIN accepted USING (delivery_id)
GROUP BY dimension, member_name
