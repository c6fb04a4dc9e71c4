SELECT file_name, line_num, email AS delivered,
       nullif(regexp_extract(delivered, '^ *([A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}) *(<--|$)', 1), '') AS value
FROM raw_client_a_customers
