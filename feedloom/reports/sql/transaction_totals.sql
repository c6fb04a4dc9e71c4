WITH transactions AS (
    SELECT DISTINCT ON (client_source, transaction_id)
           client_source, transaction_id, order_id, customer_key, order_date, currency, payment_method, total_amount,
           count(*) OVER lines AS n_lines,
           if(count(quantity * unit_price) OVER lines = n_lines, sum(quantity * unit_price) OVER lines,
               NULL) AS line_total
    FROM fact_lines WHERE transaction_id <> ''
    WINDOW lines AS (PARTITION BY client_source, transaction_id)
    ORDER BY total_amount DESC NULLS LAST, sku NULLS LAST
)
SELECT *, total_amount - line_total AS difference,
       CASE sign(difference) WHEN 0 THEN 'balanced' WHEN 1 THEN 'over' WHEN -1 THEN 'under' ELSE 'unknown' END AS status
FROM transactions
