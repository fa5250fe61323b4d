SELECT row_id, id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count,
  pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag,
  log_haversine, log_trip_duration, day_of_week, hour, month, is_jamm, is_free,
  start_at_airport1, end_at_airport1, start_at_airport2, end_at_airport2, is_airport,
  pickup_cell, dropoff_cell
FROM @feature_rows(trips, NULL)
