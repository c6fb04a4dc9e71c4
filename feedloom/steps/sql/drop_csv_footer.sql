SELECT * FROM raw_client_a_customers WHERE (customer_id LIKE '-----%') IS NOT TRUE
