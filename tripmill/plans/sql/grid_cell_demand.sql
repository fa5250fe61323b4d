WITH features AS (SELECT * FROM @feature_rows(trips, NULL)),
starts AS (SELECT pickup_cell AS cell, hour, count(*) AS n FROM features GROUP BY ALL),
ends AS (SELECT dropoff_cell AS cell, hour, count(*) AS n FROM features GROUP BY ALL)
SELECT cell, hour, coalesce(starts.n, 0) AS pickups, coalesce(ends.n, 0) AS dropoffs,
  dropoffs - pickups AS net_inflow
FROM (SELECT (range // 24 - 1)::INTEGER AS cell, (range % 24)::INTEGER AS hour FROM range(1200))
LEFT JOIN starts USING (cell, hour) LEFT JOIN ends USING (cell, hour)
