-- One row per trip of $1 and column, with the value as text and, if it has one, as a number.
SELECT t.*, cell.*
FROM @present_trips($1) AS t, LATERAL (
  VALUES
    ('id', id::VARCHAR, NULL),
    ('vendor_id', vendor_id::VARCHAR, vendor_id::DOUBLE),
    ('pickup_datetime', pickup_datetime::VARCHAR, epoch(pickup_datetime)),
    ('dropoff_datetime', dropoff_datetime::VARCHAR, epoch(dropoff_datetime)),
    ('passenger_count', passenger_count::VARCHAR, passenger_count::DOUBLE),
    ('pickup_longitude', pickup_longitude::VARCHAR, pickup_longitude::DOUBLE),
    ('pickup_latitude', pickup_latitude::VARCHAR, pickup_latitude::DOUBLE),
    ('dropoff_longitude', dropoff_longitude::VARCHAR, dropoff_longitude::DOUBLE),
    ('dropoff_latitude', dropoff_latitude::VARCHAR, dropoff_latitude::DOUBLE),
    ('store_and_fwd_flag', store_and_fwd_flag::VARCHAR, NULL),
    ('trip_duration', trip_duration::VARCHAR, trip_duration::DOUBLE)
) AS cell(column_name, item, v)
