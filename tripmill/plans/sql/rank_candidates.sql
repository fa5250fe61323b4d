WITH sound AS MATERIALIZED (SELECT * FROM @candidate_errors() WHERE mae IS NOT NULL)
SELECT candidate_id, version_id, recipe, params, -mae AS mean_test_score,
  list_stddev_pop(fold_mae) AS std_test_score,
  (rank() OVER (PARTITION BY version_id, recipe ORDER BY round(mae, 9)))::INTEGER AS rank_test_score
FROM sound
QUALIFY row_number() OVER (PARTITION BY version_id, recipe ORDER BY round(mae, 9), candidate_id) <= 5
