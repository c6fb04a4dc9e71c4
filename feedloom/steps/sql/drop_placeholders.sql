SELECT * FROM raw_client_c_customers WHERE customer_name <> 'Unknown User'
