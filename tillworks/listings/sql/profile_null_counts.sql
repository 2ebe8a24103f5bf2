SELECT column_name, null_count FROM {{profile_info}}
