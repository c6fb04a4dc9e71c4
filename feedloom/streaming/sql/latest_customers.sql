SELECT DISTINCT ON (customer_key) * EXCLUDE (file_name, line_num)
FROM customer_deliveries ORDER BY landed_at DESC, client_source DESC, file_name DESC, line_num DESC
