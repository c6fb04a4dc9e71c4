WITH cleaned AS (
    SELECT nullif(trim(string_split(COLUMNS('^order_|customer_id|channel'), '<--')[1], ' '), ''),
           client_source, file_name, line_num, landed_at
    FROM (SELECT *, 'CLIENT_A_CSV' AS client_source FROM raw_client_a_orders
          UNION ALL BY NAME SELECT *, 'CLIENT_C_CSV' AS client_source FROM raw_client_c_orders)
)
SELECT client_source, order_id, coalesce(customer_id, 'UNKNOWN_CUST') AS customer_key,
       CASE WHEN order_date IS NULL THEN DATE '1900-01-01'
            WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE) END AS order_date,
       upper(order_status) AS order_status, channel, file_name, line_num, landed_at
FROM cleaned WHERE order_id NOT LIKE '-----%'
