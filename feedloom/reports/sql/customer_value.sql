WITH customers AS (
    SELECT client_source, customer_key, currency, count(*) AS n_transactions, coalesce(sum(total_amount), 0) AS spend,
           min(order_date) FILTER (order_date BETWEEN '1900-01-02' AND '2024-12-31') AS first_order_date,
           max(order_date) FILTER (order_date BETWEEN '1900-01-02' AND '2024-12-31') AS last_order_date
    FROM transaction_totals WHERE customer_key <> 'UNKNOWN_CUST' GROUP BY ALL
)
SELECT *, (DATE '2024-12-31' - last_order_date)::INT AS recency_days,
       rank() OVER (PARTITION BY client_source, currency ORDER BY spend DESC) AS spend_rank
FROM customers
