SELECT file_name, line_num, status AS delivered, nullif(trim(string_split(delivered, '<--')[1], ' '), '') AS value
FROM raw_client_c_payments
