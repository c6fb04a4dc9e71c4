SELECT client, order_id, order_status, count(transaction_id) AS n_transactions,
       CASE WHEN count(o.client_source) = 0 THEN 'no_order' WHEN n_transactions = 0 THEN 'no_transaction'
            WHEN order_status IS DISTINCT FROM 'COMPLETED' THEN 'not_completed'
            WHEN bool_or(o.customer_key <> t.customer_key AND 'UNKNOWN_CUST' NOT IN (o.customer_key, t.customer_key))
                THEN 'customer_mismatch'
            WHEN bool_or(o.order_date <> t.order_date AND DATE '1900-01-01' NOT IN (o.order_date, t.order_date))
                THEN 'date_mismatch'
            ELSE 'matched' END AS verdict
FROM (SELECT client_source[8] AS client, * FROM silver_orders) o
FULL JOIN (SELECT client_source[8] AS client, * FROM transaction_totals) t USING (client, order_id)
WHERE order_id <> 'UNKNOWN_ORD' GROUP BY client, order_id, order_status
