WITH purchases AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY client_source, customer_key))::DATE AS cohort_month
    FROM fact_lines WHERE customer_key <> 'UNKNOWN_CUST' AND order_date <> '1900-01-01'
), sizes AS (
    SELECT client_source, cohort_month, count(DISTINCT customer_key) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT client_source, cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_key) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM purchases JOIN sizes USING (client_source, cohort_month)
GROUP BY client_source, cohort_month, months_since, cohort_size
