WITH delivered AS (
    SELECT client_source, file_name, record_pos, 0 AS item_pos, column_name, value
    FROM delivered_records UNPIVOT (value FOR column_name IN (order_date, total_amount, currency))
    UNION ALL SELECT client_source, file_name, record_pos, item_pos, column_name, value
    FROM delivered_items UNPIVOT (value FOR column_name IN (quantity, unit_price, currency))
)
SELECT * RENAME (value AS delivered),
       CASE WHEN column_name = 'currency' THEN if(length(value) > 3, 'too_long', NULL)
            WHEN column_name = 'order_date' THEN if(try_cast(value AS DATE)::VARCHAR = value, NULL, 'bad_date')
            WHEN NOT regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'not_a_number'
            WHEN column_name = 'quantity' THEN if(try_cast(value AS BIGINT) IS NULL, 'overflow', NULL)
            WHEN try_cast(value AS DECIMAL(10, 2)) IS NULL THEN 'overflow' END AS reason
FROM delivered WHERE value <> '' AND reason IS NOT NULL
