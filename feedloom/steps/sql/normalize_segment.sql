SELECT file_name, line_num, loyalty_tier AS delivered, if(tier <> '', upper(tier), 'STANDARD') AS value
FROM (SELECT *, trim(string_split(loyalty_tier, '<--')[1], ' ') AS tier FROM raw_client_a_customers)
