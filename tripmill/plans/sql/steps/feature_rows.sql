-- The usable trips of $1 with all features. Rows with the same value of $2 share their quantiles.
WITH usable AS (SELECT * FROM @vetted_trips($1, $2) WHERE failed_step > 6)
SELECT * FROM @with_features(usable)
