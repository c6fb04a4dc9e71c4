WITH files AS (
    SELECT *, lag(landed_at) OVER (PARTITION BY client_source, sender_id ORDER BY landed_at) AS earlier
    FROM transaction_files
), senders AS (
    SELECT client_source, f.sender_id, count(DISTINCT file_name) AS n_files, count(record_pos) AS n_records,
           n_records - count(*) FILTER (transaction_id <> '' AND order_id <> 'UNKNOWN_ORD' AND n_items > 0
               AND customer_key <> 'UNKNOWN_CUST' AND order_date <> '1900-01-01'
               AND total_amount IS NOT NULL) AS n_faulty,
           max(date_sub('second', earlier, f.landed_at)) AS silence
    FROM files f LEFT JOIN transaction_records USING (client_source, file_name) GROUP BY client_source, f.sender_id
)
SELECT * EXCLUDE (silence), n_faulty / nullif(n_records, 0) AS fault_rate,
       if(n_records > 0, rank() OVER (PARTITION BY client_source ORDER BY fault_rate DESC NULLS LAST),
           NULL) AS fault_rank,
       silence AS longest_silence_seconds
FROM senders
