SELECT member_id AS client_id, member_name AS client_name FROM members WHERE dimension = 'dim_clients'
