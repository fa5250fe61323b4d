-- The rows of $1, whose vendor_id is lowered, scored by each of the $2 newest linear versions.
SELECT t.*, version_id, family, age, intercept + coalesce(list_sum([
  nullif(CASE
    WHEN term.feature = 'passenger_count' THEN if(passenger_count = term.category, term.weight, 0)
    WHEN term.feature = 'vendor_id' THEN if(vendor_id = term.category, term.weight, 0)
    WHEN term.feature IN ('pickup_longitude', 'pickup_latitude', 'dropoff_longitude', 'dropoff_latitude')
    THEN term.weight * (coalesce(CASE term.feature
        WHEN 'pickup_longitude' THEN pickup_longitude
        WHEN 'pickup_latitude' THEN pickup_latitude
        WHEN 'dropoff_longitude' THEN dropoff_longitude
        ELSE dropoff_latitude
      END, term.fill_value) - term.center) / nullif(term.spread, 0)
  END, 'NaN')
  FOR term IN terms
]), 0) AS prediction
FROM $1 AS t JOIN @linear_versions() ON age <= $2
