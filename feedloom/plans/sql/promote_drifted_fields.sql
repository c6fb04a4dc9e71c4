WITH of_records AS (
    SELECT 'CLIENT_A_XML' AS client_source, file_name, record_pos,
           first(text ORDER BY pos) FILTER (path = 'Transaction/Shipping/Method') AS shipping_method,
           first(text ORDER BY pos) FILTER (path = 'Transaction/Payment/Fees/Amount') AS fee
    FROM xml_elements GROUP BY ALL
    UNION ALL
    SELECT 'CLIENT_C_JSON', file_name, record_pos, element ->> '$.shipping.method', element ->> '$.payment.fee'
    FROM json_elements
), of_items AS (
    SELECT 'CLIENT_A_XML' AS client_source, file_name, record_pos, item_pos, first(text ORDER BY pos) AS months
    FROM xml_item_elements WHERE path = 'Transaction/Items/Item/Warranty/Months' GROUP BY ALL
)
SELECT transaction_id, order_id, customer_key, sku, order_date, quantity, unit_price, total_amount, currency,
       payment_method, transaction_status, client_source, shipping_method,
       abs(try_cast(fee AS DECIMAL(10, 2))) AS fee_amount,
       abs(try_cast(try_cast(months AS DECIMAL(38, 0)) AS BIGINT)) AS warranty_months
FROM line_items
JOIN of_records USING (client_source, file_name, record_pos)
LEFT JOIN of_items USING (client_source, file_name, record_pos, item_pos)
WHERE eligible AND place = 1
