SELECT batch_id, count(*) AS batch_size,
  (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS db_total_size,
  ((20000 * batch_size + db_total_size) // (2 * db_total_size)) / 100 AS batch_ratio,
  count(*) - count(DISTINCT trip) AS num_duplicates
FROM @present_trips(trips) GROUP BY batch_id
