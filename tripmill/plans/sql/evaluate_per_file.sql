WITH features AS (SELECT * FROM @feature_rows(holdout_trips, file_path)),
files AS (
  SELECT file_path, version_id, count(*) AS n_rows
  FROM holdout_trips JOIN @linear_versions() ON age = 1 GROUP BY ALL
)
SELECT file_path, version_id, n_rows, count(prediction) AS n_scored,
  sqrt(avg(pow(prediction - log_trip_duration, 2))) AS rmse,
  avg(abs(prediction - log_trip_duration)) AS mae
FROM files LEFT JOIN @scored_rows(features, 1) USING (file_path, version_id) GROUP BY ALL
