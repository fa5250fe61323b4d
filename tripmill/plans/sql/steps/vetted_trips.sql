-- The trips of $1 with their distance and the first rule that drops them.
-- Rows with the same value of $2 share their quantiles.
WITH measured AS (
  SELECT *,
    id IS NOT NULL AND store_and_fwd_flag IS NOT NULL
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
      AND vendor_id IS NOT NULL AND passenger_count IS NOT NULL AND trip_duration IS NOT NULL
      AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
      AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL AS complete,
    CASE WHEN abs(pickup_latitude) <= 90 AND abs(dropoff_latitude) <= 90
          AND abs(pickup_longitude) <= 180 AND abs(dropoff_longitude) <= 180
      THEN 2 * 6371.0088 * asin(sqrt(least(1,
        pow(sin((radians(dropoff_latitude) - radians(pickup_latitude)) / 2), 2)
        + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * pow(sin((radians(dropoff_longitude) - radians(pickup_longitude)) / 2), 2))))
    END AS km
  FROM @present_trips($1)
), timed AS (
  SELECT *, ln(1 + km) AS log_haversine,
    quantile_cont(if(complete, trip_duration, NULL), [0.01, 0.995])
      OVER (PARTITION BY $2) AS duration_bounds
  FROM measured
), checked AS (
  SELECT *, CASE
    WHEN NOT complete THEN 1
    WHEN trip_duration NOT BETWEEN duration_bounds[1] AND duration_bounds[2] THEN 2
    WHEN passenger_count > 6 THEN 3
    WHEN trip_duration NOT BETWEEN 60 AND 43200 THEN 4
    WHEN km IS NULL THEN 5
  END AS early_step
  FROM timed
), spanned AS (
  SELECT *,
    quantile_cont(if(early_step IS NULL, log_haversine, NULL), [0.01, 0.995])
      OVER (PARTITION BY $2) AS distance_bounds
  FROM checked
)
SELECT *, coalesce(
  early_step, if(log_haversine BETWEEN distance_bounds[1] AND distance_bounds[2], 7, 6)
) AS failed_step
FROM spanned
