SELECT 'bronze' AS layer, 'raw_' || feed AS table_name, count(file_name) AS n_rows
FROM csv_feed_columns
LEFT JOIN (SELECT DISTINCT table_name, file_name, line_num FROM bronze_cells) r ON r.table_name = 'raw_' || feed
GROUP BY feed
UNION ALL SELECT 'bronze', unnest(['raw_transactions_xml', 'raw_transactions_json']), 0
UNION ALL SELECT 'silver', unnest(['dim_customers', 'dim_products', 'fact_transactions']), 0
