WITH features AS (SELECT * FROM @feature_rows(holdout_trips, NULL))
SELECT version_id, family, count(*) AS n_scored,
  sqrt(avg(pow(prediction - log_trip_duration, 2))) AS rmse,
  avg(abs(prediction - log_trip_duration)) AS mae,
  (rank() OVER (ORDER BY round(mae, 9)))::INTEGER AS mae_rank, age = 1 AS is_latest
FROM @scored_rows(features, age) GROUP BY version_id, family, age
