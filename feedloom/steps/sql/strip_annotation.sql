SELECT file_name, line_num, channel AS delivered, trim(string_split(delivered, '<--')[1], ' ') AS value,
       if(contains(delivered, '<--'), trim(regexp_extract(delivered, '(?s)<--(.*)', 1), ' '), NULL) AS note
FROM raw_client_a_orders
