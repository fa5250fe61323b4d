SELECT * EXCLUDE (source_type)
FROM @source_records()
WHERE source_type = 'json' AND file_path NOT IN (
  SELECT file_path FROM @json_fields(json_files) WHERE column_name NOT IN (
    'id', 'vendor_id', 'pickup_datetime', 'dropoff_datetime', 'passenger_count',
    'pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude',
    'store_and_fwd_flag', 'trip_duration'))
