WITH deliveries AS (
    SELECT 'dim_customers' AS dimension, customer_key AS business_key,
           ['client_source', 'customer_segment', 'email', 'first_name', 'is_active', 'last_name'] AS names,
           [client_source, customer_segment, email, first_name, is_active::VARCHAR, last_name] AS state
    FROM customer_deliveries
    UNION ALL
    SELECT 'dim_products', sku, ['category', 'client_source', 'currency', 'product_name', 'unit_price'],
           [category, client_source, currency, product_name, unit_price::VARCHAR]
    FROM product_deliveries
), repeated AS (
    SELECT dimension, business_key, names, count(*) AS n_rows, list(DISTINCT state) AS variants
    FROM deliveries GROUP BY ALL HAVING count(*) > 1
)
SELECT dimension, business_key, n_rows, len(variants) AS n_variants,
       coalesce(array_to_string(
           list_filter(names, lambda name, i: list_bool_or([v[i] IS DISTINCT FROM variants[1][i] FOR v IN variants])),
           ','), '') AS differing_columns
FROM repeated
