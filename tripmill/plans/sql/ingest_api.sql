SELECT * FROM @requested_records('api')
