WITH sums AS (
    SELECT order_id, currency, count(transaction_id) AS n_transactions, count(payment_id) AS n_payments,
           coalesce(sum(total_amount), 0) AS billed, coalesce(sum(amount) FILTER (status = 'SETTLED'), 0) AS settled,
           coalesce(sum(abs(amount)) FILTER (status = 'REFUNDED'), 0) AS refunded,
           bool_or(status = 'SETTLED') AS was_paid
    FROM (SELECT * EXCLUDE (status) FROM transaction_totals WHERE client_source = 'CLIENT_C_JSON'
          UNION ALL BY NAME SELECT * FROM silver_payments)
    WHERE order_id <> 'UNKNOWN_ORD' GROUP BY order_id, currency
)
SELECT * EXCLUDE (was_paid), billed - settled AS balance,
       CASE WHEN n_transactions = 0 THEN 'unbilled' WHEN was_paid IS NOT TRUE THEN 'unpaid'
            WHEN balance = 0 THEN 'paid' WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS verdict
FROM sums
