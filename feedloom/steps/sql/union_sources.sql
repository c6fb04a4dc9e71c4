SELECT d.* EXCLUDE (file_name, line_num, landed_at)
FROM customer_deliveries d
JOIN (SELECT 'CLIENT_A_CSV' AS client_source, file_name, line_num FROM raw_client_a_customers
      UNION ALL SELECT 'CLIENT_C_CSV', file_name, line_num FROM raw_client_c_customers)
USING (client_source, file_name, line_num)
