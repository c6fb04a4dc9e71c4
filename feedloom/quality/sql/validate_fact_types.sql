SELECT * EXCLUDE (delivered) FROM type_violations
