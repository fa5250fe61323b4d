WITH scaled AS (
  SELECT row_id, column_name, unnest(['standard', 'robust', 'minmax']) AS scaler,
    unnest([(v - mean) / deviation, (v - middle) / iqr, (v - low) / width]) AS x
  FROM @trip_values(holdout_trips) JOIN @coordinate_statistics(trips) USING (column_name)
)
SELECT row_id, scaler,
  max(x) FILTER (column_name = 'pickup_longitude') AS pickup_longitude,
  max(x) FILTER (column_name = 'pickup_latitude') AS pickup_latitude,
  max(x) FILTER (column_name = 'dropoff_longitude') AS dropoff_longitude,
  max(x) FILTER (column_name = 'dropoff_latitude') AS dropoff_latitude
FROM scaled GROUP BY ALL
