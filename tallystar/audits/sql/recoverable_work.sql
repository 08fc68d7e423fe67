WITH assignments AS (
    SELECT client, project, person,
           list_transform([client, project, person],
                          lambda name: trim(regexp_replace(lower(nfc_normalize(name)), ' +', ' ', 'g'), ' ')) AS form,
           count(job_role) AS allocation_rows, count(entry_id) AS entry_rows, sum(hours_logged) AS hours_logged
    FROM (SELECT client, project, person, job_role FROM valid_allocations
          UNION ALL BY NAME SELECT client, project, person, entry_id, hours_logged FROM valid_entries)
    GROUP BY client, project, person
)
SELECT w.client, w.project, w.person, w.entry_rows, w.hours_logged,
       p.client AS planned_client, p.project AS planned_project, p.person AS planned_person,
       count(*) OVER (PARTITION BY w.client, w.project, w.person) AS candidates
FROM assignments w JOIN assignments p USING (form)
WHERE w.allocation_rows = 0 AND p.allocation_rows > 0
QUALIFY row_number() OVER (PARTITION BY w.client, w.project, w.person
                           ORDER BY p.allocation_rows DESC, p.client, p.project, p.person) = 1
