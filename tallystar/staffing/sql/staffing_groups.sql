WITH RECURSIVE staffed AS (SELECT DISTINCT client, project, person FROM valid_allocations),
links AS (SELECT DISTINCT a.person, b.person AS other FROM staffed a JOIN staffed b USING (client, project)),
reached AS (
    SELECT person, person AS origin FROM links GROUP BY person HAVING min(other) = person
    UNION
    SELECT other, origin FROM reached JOIN links USING (person)
),
named AS (SELECT person, min(origin) AS group_name FROM reached GROUP BY person)
SELECT person, group_name, group_persons, group_projects
FROM named
JOIN (SELECT group_name, count(DISTINCT person) AS group_persons, count(DISTINCT (client, project)) AS group_projects
      FROM named JOIN staffed USING (person) GROUP BY group_name) USING (group_name)
