WITH cleaned AS (
  SELECT batch_id, count(*) FILTER (failed_step > 4) AS cleaned_rows
  FROM @vetted_trips(trips, batch_id) GROUP BY batch_id
)
SELECT batch_id, quality.* EXCLUDE (part), cleaned_rows
FROM @column_quality(batch_id) AS quality JOIN cleaned ON part = batch_id
