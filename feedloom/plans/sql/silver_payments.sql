SELECT DISTINCT ON (payment_id) * EXCLUDE (file_name, line_num, landed_at),
       min(landed_at) OVER (PARTITION BY payment_id) AS first_landed_at
FROM payment_deliveries ORDER BY landed_at DESC, file_name DESC, line_num DESC
