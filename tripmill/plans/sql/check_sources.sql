SELECT source_type, file_path,
  CASE
    WHEN failure IS NOT NULL THEN failure
    WHEN n IS NULL THEN 'empty_file'
    WHEN bad_schema THEN 'bad_schema'
    ELSE 'ok'
  END AS status,
  if(failure IS NULL, coalesce(n, 0), NULL) AS n_records
FROM @source_files()
