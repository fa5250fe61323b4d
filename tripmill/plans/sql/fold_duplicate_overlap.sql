WITH marked AS (
  SELECT fold, min(fold) OVER copies != max(fold) OVER copies AS shared
  FROM @assign_folds() JOIN @present_trips(trips) USING (row_id)
  WINDOW copies AS (PARTITION BY trip)
)
SELECT fold, count(*) AS n_rows, count(*) FILTER (shared) AS n_shared, n_shared / n_rows AS shared_rate
FROM marked GROUP BY fold
