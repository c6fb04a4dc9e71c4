SELECT client_source, transaction_id, count(*) AS n_copies, count(DISTINCT file_name) AS n_files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       min(total_amount) AS min_total, max(total_amount) AS max_total,
       count(DISTINCT (order_id, customer_key, order_date, total_amount, payment_method, n_items)) > 1 AS conflicting
FROM transaction_records WHERE transaction_id <> '' GROUP BY ALL HAVING count(*) > 1
