WITH tried AS (SELECT version_id, count(*) AS n FROM search_scores GROUP BY version_id),
best AS (
  SELECT version_id, recipe AS best_recipe, params AS best_params, mae AS best_mae
  FROM @candidate_errors() WHERE mae IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY round(mae, 9), candidate_id) = 1
)
SELECT version_id, family, model_file, strftime(saved_at, '%Y%m%d_%H%M%S') AS version_label,
  (row_number() OVER (PARTITION BY family ORDER BY saved_at, version_id))::INTEGER AS version_no,
  coalesce(n, 0) AS n_candidates, best_recipe, best_params, best_mae
FROM saved_models LEFT JOIN tried USING (version_id) LEFT JOIN best USING (version_id)
