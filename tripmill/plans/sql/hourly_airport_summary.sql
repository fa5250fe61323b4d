SELECT hour, is_airport, count(*) AS trip_count, avg(log_trip_duration) AS mean_log_duration,
  avg(log_haversine) AS mean_log_haversine
FROM @feature_rows(trips, NULL) GROUP BY ALL
