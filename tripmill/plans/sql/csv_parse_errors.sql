WITH texts AS (SELECT * FROM @csv_fields() WHERE raw IS NOT NULL)
SELECT file_path, line_no, column_name,
  if(column_name LIKE '%datetime', 'bad_timestamp', 'bad_number') AS problem, raw AS raw_value
FROM @converted_fields(texts)
WHERE column_name IN ('vendor_id', 'passenger_count', 'trip_duration') AND whole IS NULL
  OR column_name IN ('pickup_datetime', 'dropoff_datetime') AND moment IS NULL
  OR column_name IN ('pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude')
    AND fractional IS NULL
UNION ALL
SELECT file_path, line_no, '*', if(len(fields) < len(names), 'too_few_fields', 'too_many_fields'),
  line_text
FROM @csv_records() WHERE len(fields) != len(names)
