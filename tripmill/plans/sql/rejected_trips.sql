SELECT row_id, batch_id, id, step_name AS reason
FROM @vetted_trips(trips, NULL) JOIN @cleaning_steps() ON failed_step = step_no
