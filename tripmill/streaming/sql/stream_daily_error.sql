WITH features AS (SELECT * FROM @bounded_holdout())
SELECT pickup_datetime::DATE AS pickup_date, version_id, count(*) AS n_scored,
  sqrt(avg(pow(prediction - log_trip_duration, 2))) AS rmse,
  avg(abs(prediction - log_trip_duration)) AS mae
FROM @scored_rows(features, 1) GROUP BY ALL
