-- The cleaning rules in their order.
SELECT * FROM (VALUES
  (1, 'incomplete'), (2, 'duration_quantiles'), (3, 'passengers'),
  (4, 'duration_limits'), (5, 'bad_coordinates'), (6, 'distance_quantiles')
) AS steps(step_no, step_name)
