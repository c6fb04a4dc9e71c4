-- A whole JSON number has no fraction in its text, however it was written.
WITH items AS (
    SELECT *, element -> ('$.items[' || item_pos - 1 || ']') AS item,
           [if(json_type(n) = 'DOUBLE', regexp_replace(n ->> '$', '\.0$', ''), n ->> '$')
            FOR n IN [element -> '$.payment.total', item -> '$.qty', item -> '$.price.amount']] AS numbers
    FROM delivered_items JOIN json_elements USING (file_name, record_pos) WHERE client_source = 'CLIENT_C_JSON'
)
SELECT file_name, record_pos, item_pos, transaction_id, order_id, customer_key, order_date, payment_method,
       numbers[1] AS total_amount, sku, description, numbers[2] AS quantity, numbers[3] AS unit_price, i.currency
FROM items i JOIN delivered_records USING (client_source, file_name, record_pos)
