WITH days AS (
    SELECT DISTINCT client_source, transaction_id, sku, landed_at::DATE AS day,
           min(place) OVER (PARTITION BY client_source, transaction_id, sku ORDER BY landed_at::DATE) AS leader
    FROM line_items WHERE eligible
), reigns AS (
    SELECT (client_source, transaction_id, sku, leader) AS copy, min(day) AS valid_from,
           lead(min(day)) OVER (PARTITION BY client_source, transaction_id, sku ORDER BY min(day)) AS valid_to
    FROM days GROUP BY client_source, transaction_id, sku, leader
)
SELECT transaction_id, order_id, customer_key, sku, order_date, quantity, unit_price, total_amount, currency,
       payment_method, transaction_status, client_source, file_name, valid_from, valid_to
FROM line_items JOIN reigns ON copy IS NOT DISTINCT FROM (client_source, transaction_id, sku, place)
