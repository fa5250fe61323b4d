SELECT model_name, version_id, family, saved_at, model_file
FROM (SELECT *, unnest([family, 'latest']) AS model_name FROM saved_models)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, version_id DESC) = 1
