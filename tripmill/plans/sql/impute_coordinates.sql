WITH filled AS (
  SELECT row_id, column_name, unnest(['median', 'mean', 'zero']) AS strategy,
    unnest([coalesce(v, middle), coalesce(v, mean), coalesce(v, 0)]) AS x
  FROM @trip_values(holdout_trips) JOIN @coordinate_statistics(trips) USING (column_name)
)
SELECT row_id, strategy,
  max(x) FILTER (column_name = 'pickup_longitude') AS pickup_longitude,
  max(x) FILTER (column_name = 'pickup_latitude') AS pickup_latitude,
  max(x) FILTER (column_name = 'dropoff_longitude') AS dropoff_longitude,
  max(x) FILTER (column_name = 'dropoff_latitude') AS dropoff_latitude
FROM filled GROUP BY ALL
