WITH marked AS (
    SELECT *, bool_or(place = 1 AND sender_id IN (1, 2))
                  OVER (PARTITION BY client_source, transaction_id, sku) AS replaced
    FROM line_items WHERE eligible
)
SELECT transaction_id, order_id, customer_key, sku, order_date, quantity, unit_price, total_amount, currency,
       payment_method, transaction_status, client_source, file_name, replaced
FROM marked WHERE sender_id NOT IN (1, 2)
QUALIFY place = min(place) OVER (PARTITION BY client_source, transaction_id, sku)
