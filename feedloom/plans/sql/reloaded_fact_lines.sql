-- The fact with all of client A's files, but only those of client C's that landed in the first half year.
SELECT DISTINCT ON (client_source, transaction_id, sku)
       transaction_id, order_id, customer_key, sku, order_date, quantity, unit_price, total_amount, currency,
       payment_method, transaction_status, client_source
FROM line_items WHERE eligible AND (client_source = 'CLIENT_A_XML' OR landed_at < '2024-07-01') ORDER BY place
