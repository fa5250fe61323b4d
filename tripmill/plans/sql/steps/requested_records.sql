-- The records of the accepted requests whose source_type is like $1, numbered from 0.
SELECT request_id, record_no, row_number() OVER (ORDER BY request_id, record_no) - 1 AS row_id,
    id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
FROM @vetted_requests() JOIN @source_records() USING (source_type, file_path)
WHERE source_type LIKE $1 AND status = 'ok' AND record_no >= first_record AND record_no < end_record
