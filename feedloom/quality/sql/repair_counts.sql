WITH lines AS (
    SELECT client_source, signed_quantity < 0 AS negative_quantity, signed_unit_price < 0 AS negative_price,
           signed_total < 0 AS negative_total, d.order_id IS NULL AS default_order,
           d.customer_key IS NULL AS default_customer, coalesce(d.order_date, '') = '' AS default_date,
           delivered_currency IS NULL AS default_currency, d.payment_method IS NULL AS default_method
    FROM line_items JOIN delivered_records d USING (client_source, file_name, record_pos) WHERE eligible AND place = 1
), customers AS (
    SELECT DISTINCT ON (customer_key) client_source, had_email AND email IS NULL AS invalid_email,
           had_active AND is_active IS NULL AS invalid_boolean, no_tier AS default_segment
    FROM conformed_customers WHERE NOT waiting ORDER BY client_source, file_name, line_num
), products AS (
    SELECT DISTINCT ON (sku) client_source, signed_price < 0 AS negative_price,
           had_price AND unit_price IS NULL AS invalid_price
    FROM product_deliveries ORDER BY client_source, file_name, line_num
), judged AS (
    SELECT 'fact_transactions' AS table_name, *
    FROM lines UNPIVOT INCLUDE NULLS (repaired FOR rule IN (COLUMNS(* EXCLUDE (client_source))))
    UNION ALL SELECT 'dim_customers', *
    FROM customers UNPIVOT INCLUDE NULLS (repaired FOR rule IN (COLUMNS(* EXCLUDE (client_source))))
    UNION ALL SELECT 'dim_products', *
    FROM products UNPIVOT INCLUDE NULLS (repaired FOR rule IN (COLUMNS(* EXCLUDE (client_source))))
)
SELECT table_name, client_source, rule, count(*) FILTER (repaired) AS n_repaired, count(*) AS n_rows,
       n_repaired / n_rows AS share
FROM judged GROUP BY table_name, client_source, rule
