WITH cleaned AS (
    SELECT nullif(trim(string_split(COLUMNS(* EXCLUDE (file_name, line_num, landed_at)), '<--')[1], ' '), ''),
           file_name, line_num, landed_at
    FROM raw_client_c_payments
)
SELECT payment_id, coalesce(order_id, 'UNKNOWN_ORD') AS order_id, coalesce(payment_method, 'UNKNOWN') AS payment_method,
       if(upper(status) = 'REFUNDED', signed, abs(signed)) AS amount,
       if(length(currency) > 3, NULL, coalesce(currency, 'USD')) AS currency, upper(status) AS status,
       'CLIENT_C_CSV' AS client_source, file_name, line_num, landed_at
FROM (SELECT *, try_cast(amount AS DECIMAL(10, 2)) AS signed FROM cleaned) WHERE payment_id NOT LIKE '-----%'
