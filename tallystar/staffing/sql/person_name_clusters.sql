WITH RECURSIVE spellings AS (
    SELECT person, trim(regexp_replace(lower(nfc_normalize(person)), ' +', ' ', 'g'), ' ') AS form,
           count(*) AS source_rows
    FROM (SELECT person FROM all_allocations UNION ALL SELECT person FROM all_entries)
    WHERE person IS NOT NULL GROUP BY ALL
),
-- DuckDB's edit distance counts bytes, so it only narrows the pairs down; code points are compared after it.
links AS (
    SELECT a.person, b.person AS other
    FROM spellings a JOIN spellings b ON levenshtein(a.form, b.form) <= 4
    WHERE a.form = b.form OR len(list_filter(
        range(greatest(length(a.form), length(b.form))),
        lambda i: left(a.form, i) = left(b.form, i)
                  AND (substr(a.form, i + 2) IN (substr(b.form, i + 1), substr(b.form, i + 2))
                       OR substr(a.form, i + 1) = substr(b.form, i + 2)))) > 0
),
reached AS (
    SELECT person, other FROM links
    UNION
    SELECT r.person, l.other FROM reached r JOIN links l ON l.person = r.other
)
SELECT r.person, first(o.person ORDER BY o.source_rows DESC, o.person) AS canonical_person, s.source_rows,
       count(*) AS cluster_spellings
FROM reached r JOIN spellings s ON s.person = r.person JOIN spellings o ON o.person = r.other
GROUP BY ALL
