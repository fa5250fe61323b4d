SELECT * FROM @requested_records('csv')
