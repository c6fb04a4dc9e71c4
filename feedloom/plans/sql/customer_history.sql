WITH moments AS (
    SELECT DISTINCT ON (client_source, customer_key, landed_at) *,
           [first_name, last_name, email, customer_segment, is_active::VARCHAR] AS state
    FROM customer_deliveries ORDER BY file_name DESC, line_num DESC
), changes AS (
    SELECT * FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY client_source, customer_key ORDER BY landed_at)
)
SELECT * EXCLUDE (file_name, line_num, landed_at, state), (row_number() OVER in_time)::INT AS version_num,
       landed_at AS valid_from, lead(landed_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_time AS (PARTITION BY client_source, customer_key ORDER BY landed_at)
