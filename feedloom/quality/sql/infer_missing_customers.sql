WITH latest AS (
    SELECT DISTINCT ON (customer_key) * FROM transaction_records WHERE customer_key <> 'UNKNOWN_CUST'
    ORDER BY landed_at DESC, client_source DESC, file_name DESC, record_pos DESC
)
SELECT customer_key, first_name, last_name, email, client_source, n_fact_rows
FROM (SELECT customer_key, count(*) AS n_fact_rows FROM fact_lines
    ANTI JOIN dim_customers USING (customer_key) GROUP BY ALL)
LEFT JOIN latest USING (customer_key)
