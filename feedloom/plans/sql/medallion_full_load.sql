WITH given AS (
    SELECT DISTINCT table_name, file_name, line_num, value AS c1
    FROM bronze_cells JOIN csv_feed_columns ON table_name = 'raw_' || feed AND column_name = expected[1]
), added AS (
    SELECT * FROM (SELECT 'raw_' || feed AS table_name, * FROM load_bronze_csv)
    ANTI JOIN given USING (table_name, file_name, line_num)
), customers AS (
    SELECT DISTINCT ON (customer_key) * FROM conformed_customers c
    WHERE NOT waiting OR EXISTS (
        SELECT * FROM added a WHERE a.feed = lower(c.client_source[:9]) || 'customers'
                                AND a.file_name = c.file_name AND a.line_num = c.line_num)
    ORDER BY client_source, file_name, line_num
), products AS (
    SELECT DISTINCT ON (sku) * FROM (
        SELECT sku, unit_price, client_source, file_name, line_num FROM product_deliveries
        UNION ALL
        SELECT trim(string_split(c1, '<--')[1], ' '), abs(try_cast(string_split(c4, '<--')[1] AS DECIMAL(10, 2))),
               upper(feed[:9]) || 'CSV', file_name, line_num
        FROM added WHERE feed LIKE '%products')
    WHERE sku <> '' AND sku NOT LIKE '-----%' ORDER BY client_source, file_name, line_num
)
SELECT 'bronze' AS layer, 'raw_' || feed AS table_name, count(file_name) AS n_rows, count(DISTINCT c1) AS n_keys,
       NULL::BIGINT AS n_emails, NULL::DECIMAL(38, 2) AS sum_unit_price, NULL::BIGINT AS sum_quantity
FROM csv_feed_columns
LEFT JOIN (SELECT * FROM given UNION ALL SELECT table_name, file_name, line_num, c1 FROM added) r
    ON r.table_name = 'raw_' || feed
GROUP BY feed
UNION ALL SELECT 'bronze', 'raw_transactions_xml', count(*), count(DISTINCT file_name), NULL, NULL, NULL
          FROM xml_records WHERE well_formed
UNION ALL SELECT 'bronze', 'raw_transactions_json', count(document), count(document), NULL, NULL, NULL
          FROM json_documents
UNION ALL SELECT 'silver', 'dim_customers', count(*), count(customer_key), count(email), NULL, NULL FROM customers
UNION ALL SELECT 'silver', 'dim_products', count(*), count(sku), NULL, coalesce(sum(unit_price), 0), NULL FROM products
UNION ALL SELECT 'silver', 'fact_transactions', count(*), count(DISTINCT transaction_id), NULL,
                 coalesce(sum(unit_price), 0), coalesce(sum(quantity), 0)::BIGINT
          FROM fact_lines
