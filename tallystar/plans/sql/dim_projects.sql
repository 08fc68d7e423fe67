SELECT member_id AS project_id, member_name AS project_name FROM members WHERE dimension = 'dim_projects'
