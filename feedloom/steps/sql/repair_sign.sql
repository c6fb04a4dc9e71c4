SELECT file_name, line_num, unit_price AS delivered, abs(signed) AS value, signed < 0 AS was_negative
FROM (SELECT *, try_cast(string_split(unit_price, '<--')[1] AS DECIMAL(10, 2)) AS signed FROM raw_client_a_products)
