WITH moments AS (
    SELECT DISTINCT ON (client_source, sku, landed_at) *, (unit_price, currency) AS state
    FROM product_deliveries WHERE unit_price IS NOT NULL AND currency IS NOT NULL
    ORDER BY file_name DESC, line_num DESC
), changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_source, sku ORDER BY landed_at)
)
SELECT client_source, sku, landed_at AS valid_from, lead(landed_at) OVER in_time AS valid_to, unit_price, currency,
       if(currency = lag(currency) OVER in_time, unit_price - lag(unit_price) OVER in_time, NULL)::DECIMAL(10, 2)
           AS price_change
FROM changes WINDOW in_time AS (PARTITION BY client_source, sku ORDER BY landed_at)
