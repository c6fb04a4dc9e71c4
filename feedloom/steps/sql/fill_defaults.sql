SELECT file_name, line_num, customer_id AS delivered, if(id <> '', id, 'UNKNOWN_CUST') AS value
FROM (SELECT *, trim(string_split(customer_id, '<--')[1], ' ') AS id FROM raw_client_a_orders)
