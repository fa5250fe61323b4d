SELECT step_no, step_name, count(*) FILTER (failed_step >= step_no) AS rows_in,
  count(*) FILTER (failed_step > step_no) AS rows_out,
  max(CASE step_no WHEN 2 THEN duration_bounds[1] WHEN 6 THEN distance_bounds[1] END) AS low_bound,
  max(CASE step_no WHEN 2 THEN duration_bounds[2] WHEN 6 THEN distance_bounds[2] END) AS high_bound,
  if(step_no = 6, 24, 11) AS columns_out
FROM @cleaning_steps() LEFT JOIN @vetted_trips(trips, NULL) ON failed_step >= step_no
GROUP BY step_no, step_name
