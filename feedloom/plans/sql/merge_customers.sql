WITH changes AS (
    SELECT DISTINCT ON (customer_key)
           customer_key, first_name, last_name, email, customer_segment, is_active, client_source
    FROM conformed_customers WHERE waiting ORDER BY landed_at DESC, file_name DESC, line_num DESC
), effective AS (
    SELECT * FROM changes EXCEPT SELECT * FROM dim_customers
)
SELECT *, if(customer_key IN (SELECT customer_key FROM dim_customers), 'updated', 'inserted') AS merge_action
FROM effective
UNION ALL SELECT *, 'unchanged' FROM dim_customers ANTI JOIN effective USING (customer_key)
