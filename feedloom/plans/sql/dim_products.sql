SELECT DISTINCT ON (sku) sku, product_name, category, unit_price, currency, client_source
FROM product_deliveries ORDER BY client_source, file_name, line_num
