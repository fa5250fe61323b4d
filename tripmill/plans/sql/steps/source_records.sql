-- The typed records of all sources.
WITH texts AS (SELECT * FROM @source_fields())
SELECT source_type, file_path, record_no,
  max(raw) FILTER (column_name = 'id') AS id,
  max(whole) FILTER (column_name = 'vendor_id') AS vendor_id,
  max(moment) FILTER (column_name = 'pickup_datetime') AS pickup_datetime,
  max(moment) FILTER (column_name = 'dropoff_datetime') AS dropoff_datetime,
  max(whole) FILTER (column_name = 'passenger_count') AS passenger_count,
  max(fractional) FILTER (column_name = 'pickup_longitude') AS pickup_longitude,
  max(fractional) FILTER (column_name = 'pickup_latitude') AS pickup_latitude,
  max(fractional) FILTER (column_name = 'dropoff_longitude') AS dropoff_longitude,
  max(fractional) FILTER (column_name = 'dropoff_latitude') AS dropoff_latitude,
  max(raw) FILTER (column_name = 'store_and_fwd_flag') AS store_and_fwd_flag,
  max(whole) FILTER (column_name = 'trip_duration') AS trip_duration
FROM @converted_fields(texts)
GROUP BY source_type, file_path, record_no
UNION ALL
SELECT 'parquet', file_path, row_number() OVER (PARTITION BY file_path ORDER BY row_no) - 1,
    id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
FROM @present_trips(parquet_records)
