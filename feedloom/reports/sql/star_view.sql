SELECT f.client_source, transaction_id, sku, customer_key, order_date, quantity, f.unit_price, f.currency,
       (quantity * f.unit_price)::DECIMAL(38, 2) AS line_amount, customer_segment, is_active, product_name, category,
       c.client_source IS NOT NULL AS customer_found, p.client_source IS NOT NULL AS product_found
FROM fact_lines f LEFT JOIN dim_customers c USING (customer_key) LEFT JOIN dim_products p USING (sku)
