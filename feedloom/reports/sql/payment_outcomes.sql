SELECT date_trunc('month', first_landed_at)::DATE AS landed_month, payment_method, currency, count(*) AS n_payments,
       count(*) FILTER (status = 'SETTLED') AS n_settled, count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (status = 'REFUNDED') AS n_refunded,
       coalesce(sum(amount) FILTER (status = 'SETTLED'), 0) AS settled,
       coalesce(sum(abs(amount)) FILTER (status = 'REFUNDED'), 0) AS refunded,
       settled - refunded AS net, n_failed / nullif(n_settled + n_failed, 0) AS failure_rate
FROM silver_payments GROUP BY landed_month, payment_method, currency
