SELECT client AS client_name, project AS project_name, person AS person_name, job_role AS role_name,
       task AS task_name, f.date, dayname(c.date) AS day_of_week, isodow(c.date) > 5 AS is_weekend,
       hours_logged, billable, task_note
FROM facts f LEFT JOIN calendar c ON c.date = f.date
