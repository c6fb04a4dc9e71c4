SELECT file_name, line_num, amount AS delivered, try_cast(string_split(delivered, '<--')[1] AS DECIMAL(10, 2)) AS value
FROM raw_client_c_payments
