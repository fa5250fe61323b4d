-- The holdout trips that pass the store's bounds, with all features.
WITH stored AS (SELECT * FROM @vetted_trips(trips, NULL) LIMIT 1),
usable AS (
  SELECT * FROM @vetted_trips(holdout_trips, NULL)
  WHERE complete AND passenger_count <= 6 AND trip_duration BETWEEN 60 AND 43200
    AND trip_duration >= (SELECT duration_bounds[1] FROM stored)
    AND trip_duration <= (SELECT duration_bounds[2] FROM stored)
    AND log_haversine >= (SELECT distance_bounds[1] FROM stored)
    AND log_haversine <= (SELECT distance_bounds[2] FROM stored)
)
SELECT * FROM @with_features(usable)
