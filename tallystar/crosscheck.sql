-- Definitions that the jobs' cross-check statements share.
WITH null_tokens AS (
    -- The spellings of "no value" in the exports.
    SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                   '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS token
),
calendar AS (
    SELECT CAST(day AS DATE) AS date
    FROM generate_series(TIMESTAMP '2020-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS days(day)
),

-- Delivered CSV files, split into records and fields.
csv_syntax AS (
    SELECT '(?:"(?:[^"]|"")*"(?:[^",\n][^,\n]*)?|[^",\n][^,\n]*|)' AS field
),
files AS (
    SELECT delivery_id, 'allocations' AS file_kind, allocations_csv AS text,
           ['Client', 'Project', 'Role', 'Name', 'Task', 'Start Date', 'End Date', 'Estimated Hours'] AS required
    FROM deliveries
    UNION ALL
    SELECT delivery_id, 'entries', entries_csv,
           ['Client', 'Project', 'Name', 'Task', 'Date', 'Hours', 'Note', 'Billable']
    FROM deliveries
),
file_lines AS (
    SELECT delivery_id, file_kind, required, field,
           regexp_replace(text, '^\x{FEFF}', '') || chr(10) AS body,
           regexp_extract(body, '^(?:' || field || '(?:,' || field || ')*\n)*') AS sound_part,
           list_filter(regexp_extract_all(sound_part, field || '(?:,' || field || ')*\n'),
                       lambda line: NOT regexp_full_match(line, '\r?\n')) AS lines
    FROM files, csv_syntax
),
file_fields AS (
    SELECT delivery_id, file_kind, line_no,
           list_transform(
               regexp_extract_all(regexp_replace(line, '\r?\n$', ','), '(' || field || '),', 1),
               lambda cell: CASE WHEN cell LIKE '"%'
                   THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                        || regexp_replace(cell, '^"(?:[^"]|"")*"', '')
                   ELSE cell END) AS cells
    FROM (SELECT delivery_id, file_kind, field, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM file_lines)
),
file_headers AS (
    SELECT f.delivery_id, f.file_kind, f.required, coalesce(h.cells, []) AS header,
           list_filter(f.required, lambda name: NOT list_contains(coalesce(h.cells, []), name)) AS absent,
           coalesce(f.sound_part = f.body AND w.widest = len(h.cells), false) AS is_readable
    FROM file_lines f
    LEFT JOIN (SELECT * FROM file_fields WHERE line_no = 1) h USING (delivery_id, file_kind)
    LEFT JOIN (SELECT delivery_id, file_kind, max(len(cells)) AS widest FROM file_fields GROUP BY ALL) w
        USING (delivery_id, file_kind)
),
file_records AS (
    SELECT delivery_id, file_kind, line_no - 1 AS record_no, required,
           list_transform(list_transform(required, lambda name: cells[list_position(header, name)]),
                          lambda cell: CASE WHEN NOT list_contains(tokens, cell) THEN cell END) AS v
    FROM file_fields JOIN file_headers USING (delivery_id, file_kind), (SELECT list(token) AS tokens FROM null_tokens)
    WHERE line_no > 1 AND is_readable AND len(absent) = 0
),
delivered_allocations AS (
    SELECT delivery_id, v[1] AS client, v[2] AS project, v[3] AS job_role, v[4] AS person, v[5] AS task,
           v[6] AS start_date, v[7] AS end_date, v[8] AS estimated_hours
    FROM file_records WHERE file_kind = 'allocations'
),
delivered_entries AS (
    SELECT delivery_id, v[1] AS client, v[2] AS project, v[3] AS person, v[4] AS task,
           v[5] AS work_date, v[6] AS hours_logged, v[7] AS note, v[8] AS billable
    FROM file_records WHERE file_kind = 'entries'
),

-- Allocation and entry rows of every origin, typed. The untouched row is kept as `raw`.
raw_plans AS (
    SELECT 'allocations' AS origin, * FROM allocations
    UNION ALL BY NAME SELECT 'snapshots' AS origin, * FROM allocation_snapshots
    UNION ALL BY NAME SELECT 'deliveries' AS origin, * FROM delivered_allocations
),
raw_work AS (
    SELECT 'entries' AS origin, * FROM time_entries
    UNION ALL BY NAME SELECT 'changes' AS origin, * FROM entry_changes
    UNION ALL BY NAME SELECT 'deliveries' AS origin, * FROM delivered_entries
),
readings AS (
    SELECT text,
           CASE WHEN text LIKE '0000-%' OR text LIKE '%/0000' THEN NULL
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    THEN try_cast(text[:10] AS DATE)
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}')
                    THEN CAST(try_strptime(text, '%m/%d/%Y') AS DATE) END AS day,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM (SELECT unnest([start_date, end_date, estimated_hours]) AS text FROM raw_plans
          UNION SELECT unnest([work_date, hours_logged]) FROM raw_work)
),
typed_plans AS (
    SELECT *, CASE WHEN client IS NULL OR project IS NULL OR person IS NULL OR job_role IS NULL THEN 'missing_name'
                   WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
                   WHEN estimated_hours IS NULL AND raw.estimated_hours NOT IN (FROM null_tokens) THEN 'bad_hours'
              END AS fault
    FROM (SELECT r AS raw, origin, snapshot_date, delivery_id,
                 CASE WHEN client NOT IN (FROM null_tokens) THEN client END AS client,
                 CASE WHEN project NOT IN (FROM null_tokens) THEN project END AS project,
                 CASE WHEN job_role NOT IN (FROM null_tokens) THEN job_role END AS job_role,
                 CASE WHEN person NOT IN (FROM null_tokens) THEN person END AS person,
                 CASE WHEN task NOT IN (FROM null_tokens) THEN task END AS task,
                 s.day AS start_date, e.day AS end_date, h.number AS estimated_hours
          FROM raw_plans r
          LEFT JOIN readings s ON s.text = r.start_date
          LEFT JOIN readings e ON e.text = r.end_date
          LEFT JOIN readings h ON h.text = r.estimated_hours)
),
typed_work AS (
    SELECT *, CASE WHEN client IS NULL OR project IS NULL OR person IS NULL OR task IS NULL THEN 'missing_name'
                   WHEN work_date IS NULL THEN 'bad_date'
                   WHEN hours_logged IS NULL THEN 'bad_hours'
                   WHEN billable IS NULL THEN 'bad_billable' END AS fault
    FROM (SELECT r AS raw, origin, entry_id, logged_at, change_id, change_type, changed_at, delivery_id,
                 CASE WHEN client NOT IN (FROM null_tokens) THEN client END AS client,
                 CASE WHEN project NOT IN (FROM null_tokens) THEN project END AS project,
                 CASE WHEN person NOT IN (FROM null_tokens) THEN person END AS person,
                 CASE WHEN task NOT IN (FROM null_tokens) THEN task END AS task,
                 CASE WHEN note NOT IN (FROM null_tokens) THEN note END AS note,
                 CASE billable WHEN 'Yes' THEN true WHEN 'No' THEN false END AS billable,
                 d.day AS work_date, h.number AS hours_logged
          FROM raw_work r
          LEFT JOIN readings d ON d.text = r.work_date
          LEFT JOIN readings h ON h.text = r.hours_logged)
),
all_allocations AS (SELECT * FROM typed_plans WHERE origin = 'allocations'),
valid_allocations AS (SELECT * FROM all_allocations WHERE fault IS NULL),
all_entries AS (SELECT * FROM typed_work WHERE origin = 'entries'),
valid_entries AS (SELECT * FROM all_entries WHERE fault IS NULL),
unique_entries AS (SELECT DISTINCT ON (entry_id) * FROM valid_entries),

-- Entries over time, and the plan over time.
entry_versions AS (
    SELECT *, row_number() OVER events AS version_no, coalesce(logged_at, changed_at) AS valid_from,
           lead(changed_at) OVER events AS valid_to
    FROM (SELECT DISTINCT ON (entry_id, change_id) * FROM typed_work WHERE origin <> 'deliveries')
    WINDOW events AS (PARTITION BY entry_id ORDER BY changed_at NULLS FIRST, change_id)
    QUALIFY change_type IS DISTINCT FROM 'delete'
),
current_entries AS (SELECT * FROM entry_versions WHERE valid_to IS NULL),
snapshot_dates AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snapshot_no
    FROM allocation_snapshots GROUP BY snapshot_date
),
plan_lines AS (
    SELECT snapshot_no, client, project, person, job_role, min(start_date) AS start_date,
           max(end_date) AS end_date, sum(estimated_hours ORDER BY estimated_hours) AS estimated_hours
    FROM (SELECT DISTINCT * FROM typed_plans WHERE fault IS NULL) JOIN snapshot_dates USING (snapshot_date)
    GROUP BY ALL
),

-- The verdict on each delivery.
delivered_pairs AS (
    SELECT a.delivery_id, a.fault AS allocation_fault, e.fault AS entry_fault, e.origin IS NOT NULL AS is_matched
    FROM typed_plans a LEFT JOIN typed_work e USING (delivery_id, client, project, person)
    WHERE a.origin = 'deliveries'
),
verdicts AS (
    SELECT delivery_id, received_at, CASE
        WHEN delivery_id IN (SELECT delivery_id FROM file_headers WHERE NOT is_readable) THEN 'unreadable_file'
        WHEN delivery_id IN (SELECT delivery_id FROM file_headers WHERE len(absent) > 0) THEN 'missing_column'
        WHEN delivery_id IN (SELECT delivery_id FROM delivered_pairs WHERE allocation_fault = 'missing_name'
                             UNION SELECT delivery_id FROM delivered_entries WHERE task IS NULL) THEN 'missing_name'
        WHEN delivery_id IN (SELECT delivery_id FROM delivered_pairs WHERE NOT is_matched) THEN 'unmatched_allocation'
        WHEN delivery_id IN (SELECT delivery_id FROM delivered_pairs
                             WHERE coalesce(allocation_fault, entry_fault) IS NOT NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM deliveries
),

-- The star. `basis` tells the facts of the entries as logged, as edited and as delivered apart.
members AS (
    SELECT DISTINCT dimension, sha256(member_name)[:15] AS member_id, member_name
    FROM (SELECT unnest(['dim_clients', 'dim_projects', 'dim_roles', 'dim_persons']) AS dimension,
                 unnest([client, project, job_role, person]) AS member_name FROM all_allocations
          UNION ALL SELECT 'dim_tasks', task FROM all_entries)
    WHERE member_name IS NOT NULL
),
all_facts AS (
    SELECT *, client_id || project_id || task_id || role_id || person_id || strftime(date, '%Y-%m-%d') AS key_text,
           sha256(key_text)[:15] AS work_tracking_id
    FROM (SELECT e.basis, e.delivery_id, e.entry_id, e.logged_at,
                 a.client, a.project, a.person, a.job_role, a.task AS assigned_task, e.task,
                 sha256(a.client)[:15] AS client_id, sha256(a.project)[:15] AS project_id,
                 sha256(a.person)[:15] AS person_id, sha256(a.job_role)[:15] AS role_id,
                 sha256(e.task)[:15] AS task_id, e.work_date AS date, e.note AS task_note, e.hours_logged,
                 a.estimated_hours, e.billable, a.start_date, a.end_date
          FROM (SELECT 'logged' AS basis, * FROM all_entries
                UNION ALL BY NAME SELECT 'edited' AS basis, * FROM current_entries
                UNION ALL BY NAME SELECT 'delivered' AS basis, * FROM typed_work
                                  WHERE delivery_id IN (SELECT delivery_id FROM verdicts WHERE status = 'ok')) e
          JOIN typed_plans a ON a.client = e.client AND a.project = e.project AND a.person = e.person
                            AND a.delivery_id IS NOT DISTINCT FROM e.delivery_id
          WHERE a.origin <> 'snapshots' AND a.fault IS NULL AND e.fault IS NULL)
),
facts AS (SELECT * FROM all_facts WHERE basis = 'logged'),
star_tables AS (
    SELECT unnest(['dim_clients', 'dim_projects', 'dim_persons', 'dim_roles', 'dim_tasks', 'dim_time',
                   'fact_work_tracking']) AS table_name
),

-- Each allocation's days inside the calendar, and its estimate spread over its working days.
booked_days AS (
    SELECT a.*, date FROM valid_allocations a JOIN calendar ON date BETWEEN start_date AND end_date
),
planned_days AS (
    SELECT client, project, person, date, estimated_hours / working_days AS hours
    FROM booked_days
    JOIN (SELECT start_date, end_date, count(*) AS working_days
          FROM (SELECT start_date, end_date, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day
                FROM (SELECT DISTINCT start_date, end_date FROM valid_allocations))
          WHERE isodow(day) <= 5 GROUP BY ALL) USING (start_date, end_date)
    WHERE estimated_hours > 0 AND isodow(date) <= 5
)
