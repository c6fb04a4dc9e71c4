SELECT file_format, file_name, first(file_name) OVER copies AS original_file_name,
       date_sub('second', first(landed_at) OVER copies, landed_at) AS delay_seconds,
       sender_id = first(sender_id) OVER copies AS same_sender
FROM transaction_files JOIN file_bodies USING (file_format, file_name)
WINDOW copies AS (PARTITION BY file_format, body ORDER BY landed_at, file_name)
QUALIFY file_name <> original_file_name
