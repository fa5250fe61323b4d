-- All stored trips as the stage 'raw', and the clean ones again as 'clean'.
SELECT *, unnest(if(failed_step > 4, ['raw', 'clean'], ['raw'])) AS stage
FROM @vetted_trips(trips, NULL)
