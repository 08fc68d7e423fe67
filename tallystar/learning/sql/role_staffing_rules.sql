WITH RECURSIVE staffed AS (SELECT DISTINCT [client, project] AS basket, job_role FROM valid_allocations),
subsets AS (
    SELECT basket, [job_role] AS roles FROM staffed
    UNION ALL
    SELECT basket, list_append(roles, job_role) FROM subsets JOIN staffed USING (basket)
    WHERE job_role > roles[-1] AND len(roles) < 3
),
supports AS (SELECT roles, count(*) AS projects FROM subsets GROUP BY roles),
rules AS (
    SELECT roles, job_role, count(*) AS project_count, (SELECT count(DISTINCT basket) FROM staffed) AS baskets
    FROM subsets JOIN staffed USING (basket) WHERE NOT list_contains(roles, job_role) GROUP BY roles, job_role
)
SELECT array_to_string(r.roles, '|') AS given_roles, job_role AS suggested_role, project_count,
       project_count / given.projects AS confidence, confidence / (suggested.projects / baskets) AS lift
FROM rules r JOIN supports given ON given.roles = r.roles JOIN supports suggested ON suggested.roles = [job_role]
WHERE project_count >= 2 AND 100 * project_count >= baskets AND confidence >= 0.25
