SELECT part AS batch_id, column_name, n_rows, n_null, completeness,
  completeness < 0.75 AS below_threshold
FROM @column_quality(batch_id)
