SELECT count(*) AS n_samples, 11::BIGINT AS n_features,
  count(*) - count(DISTINCT trip) AS n_duplicates,
  n_duplicates / nullif(n_samples, 0) AS duplicate_rate,
  (SELECT count(*) FROM @column_quality(0) WHERE n_unique / n_rows < 0.01) AS low_unique_cols
FROM @present_trips(trips)
