SELECT file_name, line_num, order_date AS delivered,
       CASE WHEN coalesce(text, '') = '' THEN DATE '1900-01-01'
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_cast(text AS DATE) END AS value
FROM (SELECT *, trim(string_split(order_date, '<--')[1], ' ') AS text FROM raw_client_a_orders)
