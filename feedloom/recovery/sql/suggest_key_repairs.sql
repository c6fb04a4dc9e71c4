WITH spellings AS (
    SELECT 'customer' AS domain, customer_key AS key FROM dim_customers
    UNION ALL SELECT 'product', sku FROM dim_products
    UNION ALL SELECT 'order' || client_source[8], order_id FROM silver_orders
    UNION ALL BY NAME
    SELECT *, split_part(relation, '_', 2) || if(relation LIKE '%_order', client_source[8], '') AS domain,
           missing_key AS key
    FROM orphan_keys
), reduced AS (
    SELECT *, array_to_string([regexp_replace(upper(run), '^0*(.)', '\1')
                               FOR run IN regexp_extract_all(key, '\pL+|[0-9]+')], '') AS skeleton
    FROM spellings
)
SELECT o.relation, o.client_source, o.missing_key, min(k.key) AS suggested_key, o.n_rows
FROM reduced o JOIN reduced k USING (domain, skeleton)
WHERE o.relation IS NOT NULL AND k.relation IS NULL AND skeleton <> ''
GROUP BY ALL HAVING count(*) = 1
