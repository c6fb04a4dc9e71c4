WITH copies AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month, order_month + INTERVAL 1 MONTH AS closed_at
    FROM line_items WHERE eligible
), judged AS (
    SELECT *, place = 1 AS is_final,
           place = (SELECT min(o.place) FROM copies o
                    WHERE o.client_source = c.client_source AND o.transaction_id IS NOT DISTINCT FROM c.transaction_id
                      AND o.sku IS NOT DISTINCT FROM c.sku AND o.landed_at < c.closed_at) AS is_closed
    FROM copies c WHERE order_date <> '1900-01-01'
)
SELECT client_source, order_month, currency,
       count(*) FILTER (is_closed) AS closed_lines, count(*) FILTER (is_final) AS final_lines,
       coalesce(sum(quantity * unit_price) FILTER (is_closed), 0) AS closed_revenue,
       coalesce(sum(quantity * unit_price) FILTER (is_final), 0) AS final_revenue,
       final_revenue - closed_revenue AS restatement
FROM judged WHERE is_closed OR is_final GROUP BY client_source, order_month, currency
