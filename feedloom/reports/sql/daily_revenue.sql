WITH days AS (
    SELECT client_source, currency, order_date, count(*) AS n_lines,
           count(DISTINCT nullif(transaction_id, '')) AS n_transactions,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * unit_price), 0) AS revenue
    FROM fact_lines GROUP BY ALL
)
SELECT *, (SELECT sum(w.revenue) FROM days w
           WHERE w.client_source = d.client_source AND w.currency IS NOT DISTINCT FROM d.currency
             AND w.order_date BETWEEN d.order_date - 6 AND d.order_date) AS revenue_7d
FROM days d
