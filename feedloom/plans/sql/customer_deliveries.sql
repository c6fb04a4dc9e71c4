SELECT * EXCLUDE (waiting, had_email, had_active, no_tier) FROM conformed_customers WHERE NOT waiting
