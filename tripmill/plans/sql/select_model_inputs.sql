SELECT row_id, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
  passenger_count, vendor_id, log_trip_duration
FROM @build_features()
