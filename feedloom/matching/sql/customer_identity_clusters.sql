WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_key AS one, b.customer_key AS other
    FROM customer_deliveries a JOIN customer_deliveries b ON lower(a.email) = lower(b.email)
), labels(customer_key, cluster_key) USING KEY (customer_key) AS (
    SELECT customer_key, customer_key FROM dim_customers
    UNION ALL
    SELECT other, min(changed.cluster_key)
    FROM labels changed JOIN links ON one = changed.customer_key JOIN recurring.labels held ON held.customer_key = other
    WHERE changed.cluster_key < held.cluster_key GROUP BY other
), clusters AS (
    SELECT cluster_key, count(DISTINCT customer_key) AS cluster_size, count(DISTINCT lower(email)) AS n_emails,
           count(DISTINCT client_source) > 1 AS cross_client
    FROM labels JOIN customer_deliveries USING (customer_key) GROUP BY ALL
)
SELECT * FROM labels JOIN clusters USING (cluster_key)
