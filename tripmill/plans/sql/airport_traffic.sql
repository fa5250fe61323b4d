WITH visits AS (
  SELECT is_jamm, km, trip_duration, unnest([1, 1, 2, 2]) AS airport,
    unnest(['from', 'to', 'from', 'to']) AS direction,
    unnest([start_at_airport1, end_at_airport1, start_at_airport2, end_at_airport2]) AS applies
  FROM @feature_rows(trips, NULL)
)
SELECT airport, direction, is_jamm, count(*) AS trip_count, avg(km) AS mean_km,
  avg(trip_duration) AS mean_duration, quantile_cont(trip_duration, 0.5) AS median_duration
FROM visits WHERE applies GROUP BY ALL
