-- The trips of $1 with NaN as NULL, and all their trip columns together as `trip`.
SELECT *, struct_pack(
    id, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude, store_and_fwd_flag, trip_duration
) AS trip
FROM (
  SELECT * REPLACE (
    if(isnan(pickup_longitude), NULL, pickup_longitude) + 0 AS pickup_longitude,
    if(isnan(pickup_latitude), NULL, pickup_latitude) + 0 AS pickup_latitude,
    if(isnan(dropoff_longitude), NULL, dropoff_longitude) + 0 AS dropoff_longitude,
    if(isnan(dropoff_latitude), NULL, dropoff_latitude) + 0 AS dropoff_latitude)
  FROM $1
)
