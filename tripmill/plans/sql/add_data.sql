WITH loaded AS (SELECT * FROM @requested_records('%')),
batches AS (
  SELECT request_id, count(*) AS batch_size, count(*) - count(DISTINCT trip) AS num_duplicates,
    (sum(count(*)) OVER (ORDER BY request_id))::BIGINT AS db_total_size
  FROM @present_trips(loaded) GROUP BY request_id
)
SELECT request_id, status, if(status = 'ok', n, NULL) AS csv_total_size, batch_size, db_total_size,
  ((20000 * batch_size + db_total_size) // (2 * db_total_size)) / 100 AS batch_ratio, num_duplicates
FROM @vetted_requests() LEFT JOIN batches USING (request_id)
