SELECT * EXCLUDE (part) FROM @column_quality(0)
