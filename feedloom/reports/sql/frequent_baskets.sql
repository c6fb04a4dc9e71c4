WITH RECURSIVE contents AS (
    SELECT client_source, transaction_id, sku, count(DISTINCT transaction_id) OVER (PARTITION BY client_source) AS n_all
    FROM fact_lines WHERE transaction_id <> '' AND sku <> ''
), grown AS (
    SELECT client_source, transaction_id, [sku] AS members, n_all, count(*) OVER (PARTITION BY client_source, sku) AS n
    FROM contents
    UNION ALL
    SELECT client_source, transaction_id, list_append(members, sku), g.n_all,
           count(*) OVER (PARTITION BY client_source, members, sku)
    FROM grown g JOIN contents USING (client_source, transaction_id)
    WHERE sku > members[-1] AND len(members) < 4 AND n >= 3 AND n * 1000 >= g.n_all
)
SELECT DISTINCT client_source, array_to_string(members, '|') AS skus, len(members)::INT AS n_skus,
       n AS n_baskets, n / n_all AS support
FROM grown WHERE len(members) > 1 AND n >= 3 AND n * 1000 >= n_all
