SELECT member_id AS role_id, member_name AS role_name FROM members WHERE dimension = 'dim_roles'
