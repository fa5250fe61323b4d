WITH marked AS (
  SELECT batch_id, trip, batch_id > min(batch_id) OVER (PARTITION BY trip) AS seen
  FROM @present_trips(trips)
)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (seen) AS n_seen_before,
  count(DISTINCT trip) FILTER (NOT seen) AS n_new,
  n_rows - n_seen_before - n_new AS n_repeated_within, n_seen_before / n_rows AS seen_share
FROM marked GROUP BY batch_id
