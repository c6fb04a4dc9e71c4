WITH RECURSIVE ties AS (
    SELECT DISTINCT client_source, transaction_id, if(order_id IN ('', 'UNKNOWN_ORD'), NULL, order_id) AS order_id
    FROM transaction_records WHERE transaction_id <> ''
), labels(client_source, transaction_id, group_id) USING KEY (client_source, transaction_id) AS (
    SELECT DISTINCT client_source, transaction_id, transaction_id FROM ties
    UNION ALL
    SELECT b.client_source, b.transaction_id, min(changed.group_id)
    FROM labels changed JOIN ties a USING (client_source, transaction_id)
    JOIN ties b ON b.client_source = a.client_source AND b.order_id = a.order_id
    JOIN recurring.labels held ON held.client_source = b.client_source AND held.transaction_id = b.transaction_id
    WHERE changed.group_id < held.group_id GROUP BY ALL
), sizes AS (
    SELECT client_source, group_id, count(DISTINCT transaction_id) AS n_transactions,
           count(DISTINCT order_id) AS n_orders
    FROM labels JOIN ties USING (client_source, transaction_id) GROUP BY ALL
)
SELECT *, n_transactions > 1 AND n_orders > 1 AS tangled FROM labels JOIN sizes USING (client_source, group_id)
