WITH features AS (SELECT * EXCLUDE (trip) FROM @feature_rows(trips, NULL)),
scaled AS (
  SELECT row_id, column_name, unnest(['option1', 'option2', 'option3']) AS recipe, unnest([
    (coalesce(v, middle) - mean) / deviation,
    (coalesce(v, mean) - middle) / iqr,
    (coalesce(v, 0) - low) / width
  ]) AS x
  FROM @trip_values(holdout_trips) JOIN @coordinate_statistics(features) USING (column_name)
)
SELECT row_id, recipe,
  max(x) FILTER (column_name = 'pickup_longitude') AS pickup_longitude,
  max(x) FILTER (column_name = 'pickup_latitude') AS pickup_latitude,
  max(x) FILTER (column_name = 'dropoff_longitude') AS dropoff_longitude,
  max(x) FILTER (column_name = 'dropoff_latitude') AS dropoff_latitude,
  max(if(recipe = 'option2', passenger_code[2:], passenger_code)) AS passenger_code,
  max(if(recipe = 'option2', vendor_code[2:], vendor_code)) AS vendor_code
FROM scaled JOIN @holdout_codes(features, 1) USING (row_id) GROUP BY row_id, recipe
