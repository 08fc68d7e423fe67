WITH present AS (SELECT DISTINCT client, project, person, date FROM booked_days)
SELECT a.person AS person_a, b.person AS person_b, count(DISTINCT (client, project)) AS shared_projects,
       count(DISTINCT date) AS shared_days
FROM present a JOIN present b USING (client, project, date)
WHERE a.person < b.person
GROUP BY ALL
