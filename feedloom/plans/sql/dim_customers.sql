SELECT DISTINCT ON (customer_key) * EXCLUDE (file_name, line_num, landed_at)
FROM customer_deliveries ORDER BY client_source, file_name, line_num
