WITH lowered AS (SELECT * REPLACE (vendor_id - 1 AS vendor_id) FROM @present_trips(trips))
SELECT row_id, version_id, prediction, nullif(exp(prediction) - 1, 'Infinity') AS predicted_seconds
FROM @scored_rows(lowered, 1)
