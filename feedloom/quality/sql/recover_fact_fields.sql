WITH lines AS (
    SELECT *, coalesce(order_date = '1900-01-01', true) AS lost_date, customer_key = 'UNKNOWN_CUST' AS lost_customer,
           coalesce(sku, '') = '' AS lost_sku
    FROM line_items WHERE eligible AND place = 1
)
SELECT f.client_source, transaction_id, sku,
       if(lost_date, nullif(o.order_date, DATE '1900-01-01'), NULL) AS recovered_date,
       if(lost_customer, nullif(o.customer_key, 'UNKNOWN_CUST'), NULL) AS recovered_customer_key,
       (SELECT if(count(*) = 1, min(p.sku), NULL) FROM dim_products p
        WHERE lost_sku AND p.client_source[8] = f.client_source[8]
          AND lower(p.product_name) = lower(trim(f.description, ' '))) AS recovered_sku
FROM lines f
LEFT JOIN silver_orders o
    ON o.client_source[8] = f.client_source[8] AND o.order_id = f.order_id AND o.order_id <> 'UNKNOWN_ORD'
WHERE lost_date OR lost_customer OR lost_sku
