WITH features AS (SELECT * FROM @feature_rows(holdout_trips, NULL)),
named AS (
  SELECT model_name, arg_min(version_id, age) AS version_id
  FROM (SELECT *, unnest([family, 'latest']) AS model_name FROM @linear_versions())
  GROUP BY model_name
)
SELECT model_name, version_id, (SELECT count(*) FROM holdout_trips) AS n_rows,
  (SELECT count(*) FROM @vetted_trips(holdout_trips, NULL) WHERE failed_step > 4) AS n_clean,
  count(prediction) AS n_scored,
  sqrt(avg(pow(prediction - log_trip_duration, 2))) AS rmse,
  avg(abs(prediction - log_trip_duration)) AS mae
FROM named LEFT JOIN @scored_rows(features, age) USING (version_id)
GROUP BY model_name, version_id
