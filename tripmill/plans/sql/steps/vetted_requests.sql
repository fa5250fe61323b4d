-- Every load request with its status and the records that it asks for.
SELECT request_id, source_type, file_path, n,
  greatest(if(slice_start < 0, n + slice_start, slice_start), 0) AS first_record,
  least(if(slice_end < 0, n + slice_end, coalesce(slice_end, n)), n) AS end_record,
  CASE
    WHEN source_type NOT IN ('csv', 'json', 'api', 'parquet') THEN 'bad_type'
    WHEN files.file_path IS NULL THEN 'not_found'
    WHEN failure IS NOT NULL THEN failure
    WHEN n IS NULL THEN 'empty_file'
    WHEN first_record >= end_record THEN 'empty_slice'
    WHEN bad_schema THEN 'bad_schema'
    ELSE 'ok'
  END AS status
FROM load_requests
LEFT JOIN @source_files() AS files USING (source_type, file_path)
