SELECT * FROM raw_client_a_customers WHERE length(customer_id) > 0
