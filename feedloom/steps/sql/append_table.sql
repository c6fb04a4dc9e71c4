SELECT order_id, order_date, client_source, file_name, line_num, landed_at FROM order_deliveries
