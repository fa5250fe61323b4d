-- What fills and scalers learn from each coordinate of $1.
SELECT column_name, avg(v) AS mean, quantile_cont(v, 0.5) AS middle, min(v) AS low,
  coalesce(nullif(stddev_pop(v), 0), 1) AS deviation,
  coalesce(nullif(quantile_cont(v, 0.75) - quantile_cont(v, 0.25), 0), 1) AS iqr,
  coalesce(nullif(max(v) - min(v), 0), 1) AS width
FROM @trip_values($1)
WHERE column_name LIKE '%itude'
GROUP BY column_name
