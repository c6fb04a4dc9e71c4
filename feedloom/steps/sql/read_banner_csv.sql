SELECT * EXCLUDE (value) FROM null_tokens
