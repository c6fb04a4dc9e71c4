SELECT file_name, record_pos, item_pos, transaction_id, order_id, customer_key, order_date, payment_method,
       total_amount, sku, description, quantity, unit_price, r.currency
FROM delivered_items JOIN delivered_records r USING (client_source, file_name, record_pos)
WHERE client_source = 'CLIENT_A_XML'
