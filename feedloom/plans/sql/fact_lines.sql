SELECT transaction_id, order_id, customer_key, sku, order_date, quantity, unit_price, total_amount, currency,
       payment_method, transaction_status, client_source
FROM line_items WHERE eligible AND place = 1
