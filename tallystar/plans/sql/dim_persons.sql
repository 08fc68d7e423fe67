SELECT member_id AS person_id, member_name AS person_name FROM members WHERE dimension = 'dim_persons'
