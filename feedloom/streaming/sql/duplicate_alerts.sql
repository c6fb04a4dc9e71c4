SELECT client_source, file_name, record_pos, transaction_id, landed_at,
       lag(file_name) OVER copies AS previous_file_name,
       total_amount IS DISTINCT FROM lag(total_amount) OVER copies AS total_changed
FROM transaction_records WHERE transaction_id <> ''
WINDOW copies AS (PARTITION BY client_source, transaction_id ORDER BY landed_at, file_name, record_pos)
QUALIFY landed_at <= lag(landed_at) OVER copies + INTERVAL 720 HOURS
