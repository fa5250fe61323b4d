WITH cells AS (
  UNPIVOT (
    SELECT batch_id, log_trip_duration, log_haversine,
      pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
    FROM @feature_rows(trips, NULL)
  ) ON COLUMNS(* EXCLUDE (batch_id)) INTO NAME column_name VALUE v
), batches AS (
  SELECT batch_id, column_name, count(*) AS n_rows, favg(v) AS batch_mean FROM cells GROUP BY ALL
), pasts AS (
  SELECT batches.*, count(v) AS prior_rows, favg(v) AS prior_mean, stddev_samp(v) AS prior_std
  FROM batches
  LEFT JOIN cells ON cells.column_name = batches.column_name AND cells.batch_id < batches.batch_id
  GROUP BY ALL
)
SELECT *, (batch_mean - prior_mean) / nullif(prior_std, 0) AS shift FROM pasts
