WITH spellings AS (
    SELECT name_kind, spelling, trim(regexp_replace(lower(nfc_normalize(spelling)), ' +', ' ', 'g'), ' ') AS normal_name,
           count(*) AS source_rows
    FROM (SELECT unnest(['client', 'project', 'person', 'task', 'job_role']) AS name_kind,
                 unnest([client, project, person, task, job_role]) AS spelling FROM all_allocations
          UNION ALL
          SELECT unnest(['client', 'project', 'person', 'task']), unnest([client, project, person, task])
          FROM all_entries)
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER (alike ORDER BY source_rows DESC, spelling) AS preferred_spelling
FROM spellings
WINDOW alike AS (PARTITION BY name_kind, normal_name)
QUALIFY count(*) OVER alike > 1
