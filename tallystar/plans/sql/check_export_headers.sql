SELECT delivery_id, file_kind, coalesce(array_to_string(absent, ','), '') AS missing_columns,
       len(list_filter(header, lambda name: NOT list_contains(required, name))) AS extra_columns,
       len(absent) = 0 AS passed
FROM file_headers
