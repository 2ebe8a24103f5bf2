SELECT CASE WHEN COLUMNS(*)::VARCHAR <> '' THEN COLUMNS(*) END AS "\0" FROM {{listings_without_nan}}
