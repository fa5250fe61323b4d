SELECT row_id, batch_id,
    id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
FROM @vetted_trips(trips, NULL) WHERE failed_step > 4
