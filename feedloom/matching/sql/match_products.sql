WITH worded AS (
    SELECT *, list_distinct(regexp_extract_all(lower(product_name), '[\pL\p{Nd}]+')) AS tokens FROM dim_products
), words AS (
    SELECT *, len(tokens) AS size, unnest(tokens) AS token FROM worded
), pairs AS (
    SELECT c.sku AS sku_c, a.sku AS sku_a, a.size + c.size AS sizes, count(*) AS shared,
           if(a.currency = c.currency, c.unit_price - a.unit_price, NULL)::DECIMAL(10, 2) AS price_difference
    FROM words a JOIN words c USING (token)
    WHERE a.client_source = 'CLIENT_A_CSV' AND c.client_source = 'CLIENT_C_CSV' GROUP BY ALL
)
SELECT DISTINCT ON (sku_c) sku_c, sku_a, shared / (sizes - shared) AS similarity, price_difference
FROM pairs WHERE shared * 5 >= (sizes - shared) * 4 ORDER BY similarity DESC, sku_a
