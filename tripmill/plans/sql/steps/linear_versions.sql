-- The saved models that hold terms. The newest has age 1.
SELECT *, row_number() OVER (ORDER BY saved_at DESC, version_id DESC) AS age
FROM saved_models WHERE intercept IS NOT NULL AND terms IS NOT NULL
