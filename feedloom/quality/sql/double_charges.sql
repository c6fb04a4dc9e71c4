SELECT payment_id, lag(payment_id) OVER charges AS previous_payment_id, order_id, amount, currency,
       date_sub('second', lag(first_landed_at) OVER charges, first_landed_at) AS gap_seconds
FROM silver_payments WHERE status = 'SETTLED' AND amount > 0 AND currency IS NOT NULL AND order_id <> 'UNKNOWN_ORD'
WINDOW charges AS (PARTITION BY order_id, payment_method, currency, amount ORDER BY first_landed_at, payment_id)
QUALIFY first_landed_at <= lag(first_landed_at) OVER charges + INTERVAL 72 HOURS
