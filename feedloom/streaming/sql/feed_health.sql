SELECT client_source, landed_at::DATE AS landed_date, count(*) AS n_files, sum(strlen(content))::BIGINT AS n_bytes,
       sum(b.n_records)::BIGINT AS n_records, sum(b.n_unreadable)::BIGINT AS n_unreadable,
       count(*) FILTER (b.n_records = 0) AS n_barren_files,
       sum(b.n_unreadable) / nullif(sum(b.n_records + b.n_unreadable), 0) AS reject_rate
FROM transaction_files JOIN load_balance b USING (client_source, file_name) GROUP BY client_source, landed_date
