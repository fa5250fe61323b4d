-- Every waiting file or reply: why it cannot be read, its records, and whether its columns fit.
WITH files AS (
  SELECT DISTINCT 'csv' AS source_type, file_path, NULL AS failure FROM csv_lines
  UNION ALL SELECT DISTINCT 'parquet', file_path, NULL FROM parquet_records
  UNION ALL SELECT 'json', file_path,
    if(file_path IN (SELECT file_path FROM @json_layouts(json_files)), NULL, 'unreadable')
  FROM json_files
  UNION ALL (
    WITH replies AS (SELECT url AS file_path, * FROM api_responses)
    SELECT 'api', file_path, CASE
      WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
      WHEN file_path NOT IN (SELECT file_path FROM @json_layouts(replies)) THEN 'unreadable' END
    FROM replies)
), contents AS (
  SELECT source_type, file_path, max(record_no) + 1 AS n, bool_or(column_name NOT IN (
    'id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count',
    'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
    'store_and_fwd_flag', 'trip_duration'
  )) AS bad_schema
  FROM @source_fields() GROUP BY ALL
  UNION ALL SELECT 'parquet', file_path, count(*), false FROM parquet_records GROUP BY file_path
)
SELECT * FROM files LEFT JOIN contents USING (source_type, file_path)
