SELECT DISTINCT ON (client_source, order_id) * EXCLUDE (file_name, line_num, landed_at),
       min(landed_at) OVER same_order AS first_landed_at, count(*) OVER same_order AS n_deliveries
FROM (SELECT DISTINCT * FROM order_deliveries)
WINDOW same_order AS (PARTITION BY client_source, order_id)
ORDER BY landed_at DESC, file_name DESC, line_num DESC
