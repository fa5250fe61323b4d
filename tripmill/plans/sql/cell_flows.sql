SELECT pickup_cell, dropoff_cell, is_jamm, count(*) AS trip_count,
  quantile_cont(trip_duration, 0.5) AS median_duration,
  quantile_cont(trip_duration, 0.95) AS p95_duration,
  sum(km) / (sum(trip_duration) / 3600) AS speed_kmh
FROM @feature_rows(trips, NULL) GROUP BY ALL
