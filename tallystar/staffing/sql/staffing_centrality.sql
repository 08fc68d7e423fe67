WITH RECURSIVE staffed AS (SELECT DISTINCT client, project, person FROM valid_allocations),
links AS (
    SELECT a.person, b.person AS other, count(*) / sum(count(*)) OVER (PARTITION BY a.person) AS share
    FROM staffed a JOIN staffed b USING (client, project) WHERE a.person <> b.person GROUP BY a.person, b.person
),
persons AS (
    SELECT person, count(DISTINCT other) AS coworkers, count(*) OVER () AS n
    FROM (SELECT DISTINCT person FROM staffed) LEFT JOIN links USING (person) GROUP BY person
),
flows AS (
    SELECT person, other, share FROM links
    UNION ALL SELECT a.person, b.person, 1 / a.n FROM persons a, persons b WHERE a.coworkers = 0
),
scores AS (
    SELECT person, n, 0 AS iteration, 1 / n AS score FROM persons
    UNION ALL
    SELECT other, n, iteration + 1, 0.15 / n + 0.85 * sum(score * share)
    FROM scores JOIN flows USING (person) WHERE iteration < 20 GROUP BY other, n, iteration
)
SELECT person, coworkers, score FROM scores JOIN persons USING (person) WHERE iteration = 20
