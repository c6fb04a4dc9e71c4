SELECT * EXCLUDE (currency) REPLACE (
    coalesce(order_id, 'UNKNOWN_ORD') AS order_id,
    coalesce(customer_key, 'UNKNOWN_CUST') AS customer_key,
    CASE WHEN coalesce(order_date, '') = '' THEN DATE '1900-01-01'
         WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_cast(order_date AS DATE) END AS order_date,
    abs(try_cast(total_amount AS DECIMAL(10, 2))) AS total_amount,
    coalesce(payment_method, 'UNKNOWN') AS payment_method,
    if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), email, NULL) AS email,
    n_items::INT AS n_items)
FROM delivered_records
