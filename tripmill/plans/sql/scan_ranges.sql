SELECT request_id, trips.*
FROM train_requests
JOIN trips ON row_id >= range_start AND (row_id < range_end OR range_end IS NULL)
