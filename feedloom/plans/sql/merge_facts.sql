SELECT transaction_id, order_id, customer_key, sku, order_date, quantity, unit_price, total_amount, currency,
       payment_method, transaction_status, client_source, file_name,
       CASE WHEN landed_at < '2024-10-01' THEN 'kept'
            WHEN min(landed_at) OVER (PARTITION BY client_source, transaction_id, sku) < '2024-10-01' THEN 'replaced'
            ELSE 'inserted' END AS merge_action
FROM line_items WHERE eligible QUALIFY place = 1
