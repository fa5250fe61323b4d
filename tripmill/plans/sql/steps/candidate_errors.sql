-- The recorded candidates, with the mean error of those that have one for every fold.
SELECT *,
  if(list_count(fold_mae) = len(fold_mae), nullif(list_avg(fold_mae), 'NaN'), NULL) AS mae
FROM search_scores
