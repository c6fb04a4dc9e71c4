WITH cleaned AS (
    SELECT nullif(trim(string_split(COLUMNS('sku|product_name|category|unit_price|currency'), '<--')[1], ' '), ''),
           client_source, file_name, line_num, landed_at
    FROM (SELECT *, 'CLIENT_A_CSV' AS client_source FROM raw_client_a_products
          UNION SELECT *, 'CLIENT_C_CSV' FROM raw_client_c_products)
), priced AS (
    SELECT *, try_cast(unit_price AS DECIMAL(10, 2)) AS signed_price, unit_price IS NOT NULL AS had_price FROM cleaned
)
SELECT * REPLACE (abs(signed_price) AS unit_price, if(length(currency) <= 3, currency, NULL) AS currency)
FROM priced WHERE sku NOT LIKE '-----%'
