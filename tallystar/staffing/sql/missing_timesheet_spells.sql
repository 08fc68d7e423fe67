WITH workdays AS (SELECT date, row_number() OVER (ORDER BY date) AS day_no FROM calendar WHERE isodow(date) <= 5),
silent AS (SELECT person, date FROM booked_days EXCEPT SELECT person, work_date FROM valid_entries)
SELECT person, min(date) AS first_date, max(date) AS last_date, count(*) AS silent_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY person ORDER BY date) AS spell
      FROM silent JOIN workdays USING (date))
GROUP BY person, spell
