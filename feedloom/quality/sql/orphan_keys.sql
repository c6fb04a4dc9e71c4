WITH unmatched AS (
    SELECT 'fact_customer' AS relation, client_source, customer_key AS missing_key
    FROM fact_lines ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'fact_product', client_source, sku FROM fact_lines ANTI JOIN dim_products USING (sku)
    UNION ALL SELECT 'fact_order', client_source, order_id FROM fact_lines f
              ANTI JOIN silver_orders o ON f.order_id = o.order_id AND f.client_source[8] = o.client_source[8]
    UNION ALL SELECT 'order_customer', client_source, customer_key
              FROM silver_orders ANTI JOIN dim_customers USING (customer_key)
    UNION ALL SELECT 'payment_order', client_source, order_id
              FROM silver_payments ANTI JOIN silver_orders USING (client_source, order_id)
)
SELECT *, count(*) AS n_rows FROM unmatched WHERE missing_key NOT IN ('UNKNOWN_CUST', 'UNKNOWN_ORD') GROUP BY ALL
