SELECT dimension, member_id, member_name FROM members
