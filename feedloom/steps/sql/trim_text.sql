SELECT file_name, line_num, customer_id AS delivered, trim(delivered, ' ') AS value FROM raw_client_a_customers
