SELECT f.client_source, date_trunc('month', order_date)::DATE AS order_month, currency,
       h.customer_key IS NOT NULL AS customer_known, customer_segment,
       count(*) AS n_lines, coalesce(sum(quantity * unit_price), 0)::DECIMAL(38, 2) AS revenue
FROM fact_lines f
LEFT JOIN customer_history h
    ON h.client_source[8] = f.client_source[8] AND h.customer_key = f.customer_key
   AND order_date >= valid_from::DATE AND order_date < coalesce(valid_to::DATE, 'infinity')
WHERE order_date <> '1900-01-01' GROUP BY ALL
