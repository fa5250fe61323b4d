-- The vetted trips of $1 with all features.
WITH placed AS (
  SELECT * REPLACE (vendor_id - 1 AS vendor_id, if(store_and_fwd_flag = 'N', 0, 1) AS store_and_fwd_flag),
    ln(1 + trip_duration) AS log_trip_duration,
    (isodow(pickup_datetime) - 1)::INTEGER AS day_of_week,
    hour(pickup_datetime)::INTEGER AS hour,
    month(pickup_datetime)::INTEGER AS month,
    hour(pickup_datetime) IN (7, 8, 9, 16, 17, 18, 19) AS is_jamm,
    2 * 6371.0088 * asin(sqrt(pow(sin(radians(pickup_latitude - 40.6413) / 2), 2)
      + cos(radians(pickup_latitude)) * cos(radians(40.6413))
      * pow(sin(radians(pickup_longitude + 73.7781) / 2), 2))) <= 2 AS start_at_airport1,
    2 * 6371.0088 * asin(sqrt(pow(sin(radians(dropoff_latitude - 40.6413) / 2), 2)
      + cos(radians(dropoff_latitude)) * cos(radians(40.6413))
      * pow(sin(radians(dropoff_longitude + 73.7781) / 2), 2))) <= 2 AS end_at_airport1,
    2 * 6371.0088 * asin(sqrt(pow(sin(radians(pickup_latitude - 40.6895) / 2), 2)
      + cos(radians(pickup_latitude)) * cos(radians(40.6895))
      * pow(sin(radians(pickup_longitude + 74.1745) / 2), 2))) <= 2 AS start_at_airport2,
    2 * 6371.0088 * asin(sqrt(pow(sin(radians(dropoff_latitude - 40.6895) / 2), 2)
      + cos(radians(dropoff_latitude)) * cos(radians(40.6895))
      * pow(sin(radians(dropoff_longitude + 74.1745) / 2), 2))) <= 2 AS end_at_airport2,
    floor((pickup_latitude - 40.7081) / 0.15 * 7) AS pickup_row,
    floor((pickup_longitude + 74.0462) / 0.15 * 7) AS pickup_column,
    floor((dropoff_latitude - 40.7081) / 0.15 * 7) AS dropoff_row,
    floor((dropoff_longitude + 74.0462) / 0.15 * 7) AS dropoff_column
  FROM $1
)
SELECT *, NOT is_jamm AS is_free,
  start_at_airport1 OR end_at_airport1 OR start_at_airport2 OR end_at_airport2 AS is_airport,
  if(pickup_row BETWEEN 0 AND 6 AND pickup_column BETWEEN 0 AND 6,
    7 * pickup_row + pickup_column, -1)::INTEGER AS pickup_cell,
  if(dropoff_row BETWEEN 0 AND 6 AND dropoff_column BETWEEN 0 AND 6,
    7 * dropoff_row + dropoff_column, -1)::INTEGER AS dropoff_cell
FROM placed
