SELECT * FROM @requested_records('json')
