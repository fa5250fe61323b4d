-- The summary statistics of the trips of $1, per request_id.
WITH cells AS (
  SELECT request_id, column_name, item, v,
    column_name LIKE '%itude' OR column_name = 'trip_duration' AS is_numeric
  FROM @trip_values($1)
), figures AS (
  SELECT request_id, column_name, [avg(v), stddev_samp(v)] AS moments,
    quantile_cont(v, [0.05, 0.25, 0.5, 0.75, 0.95]) AS percentiles
  FROM cells WHERE is_numeric GROUP BY ALL
), totals AS (
  SELECT request_id, column_name, count(*) AS n_rows, count(item) AS n_present,
    count(DISTINCT item) AS n_unique
  FROM cells WHERE NOT is_numeric GROUP BY ALL
), commonest AS (
  SELECT request_id, column_name, item, count(*) AS n,
    row_number() OVER (PARTITION BY request_id, column_name ORDER BY count(*) DESC, v, item) AS place
  FROM cells WHERE NOT is_numeric AND item IS NOT NULL
  GROUP BY request_id, column_name, item, v
)
SELECT request_id, column_name,
  unnest(['mean', 'std', 'p05', 'p25', 'p50', 'p75', 'p95']) AS statistic,
  NULL::VARCHAR AS item, unnest(list_concat(moments, percentiles)) AS figure
FROM figures
UNION ALL SELECT request_id, column_name, 'n_unique', NULL, n_unique FROM totals
UNION ALL SELECT request_id, column_name, 'top_freq', item, n / n_rows
FROM commonest JOIN totals USING (request_id, column_name) WHERE place = 1
UNION ALL SELECT request_id, column_name, 'share_' || place, item, n / n_present
FROM commonest JOIN totals USING (request_id, column_name) WHERE place <= 10
