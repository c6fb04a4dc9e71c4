-- Both clients' customer rows, from the raw tables and, marked as waiting, from the CSV files.
WITH client_a AS (
    SELECT customer_id, first_name, last_name, email, loyalty_tier, is_active, file_name, line_num, landed_at,
           false AS waiting
    FROM raw_client_a_customers
    UNION SELECT c1, c2, c3, c4, c5, c7, file_name, line_num, landed_at, true
          FROM load_bronze_csv WHERE feed = 'client_a_customers'
), client_c AS (
    SELECT customer_id, customer_name, email, segment, is_active, file_name, line_num, landed_at, false AS waiting
    FROM raw_client_c_customers
    UNION SELECT c1, c2, c3, c4, c5, file_name, line_num, landed_at, true
          FROM load_bronze_csv WHERE feed = 'client_c_customers'
), cleaned AS (
    SELECT is_a, waiting, file_name, line_num, landed_at,
           trim(string_split(COLUMNS(* EXCLUDE (is_a, waiting, file_name, line_num, landed_at)), '<--')[1], ' ')
    FROM (SELECT *, true AS is_a FROM client_a
          UNION ALL BY NAME SELECT *, false AS is_a FROM client_c WHERE customer_name <> 'Unknown User') stored
    WHERE stored.customer_id <> '' AND stored.customer_id NOT LIKE '-----%'
), spelled AS (
    SELECT *, lower(if(is_a, string_split(is_active, ' ')[1], is_active)) AS active_word FROM cleaned
)
SELECT customer_id AS customer_key,
       if(is_a, first_name, string_split(customer_name, ' ')[1]) AS first_name,
       if(is_a, last_name, string_split(customer_name || ' ', ' ')[2]) AS last_name,
       if(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), email, NULL) AS email,
       upper(if(is_a, coalesce(nullif(loyalty_tier, ''), 'STANDARD'), segment)) AS customer_segment,
       CASE WHEN active_word IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN active_word IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_active,
       if(is_a, 'CLIENT_A_CSV', 'CLIENT_C_CSV') AS client_source, file_name, line_num, landed_at, waiting,
       s.email <> '' AS had_email, s.is_active <> '' AS had_active, is_a AND coalesce(loyalty_tier, '') = '' AS no_tier
FROM spelled s
