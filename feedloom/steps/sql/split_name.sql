SELECT file_name, line_num, customer_name AS delivered, words[1] AS first_name, words[2] AS last_name
FROM (SELECT *, string_split(trim(string_split(customer_name, '<--')[1], ' ') || ' ', ' ') AS words
      FROM raw_client_c_customers)
