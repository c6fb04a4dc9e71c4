SELECT DISTINCT o.order_id, o.landed_at AS order_landed_at, payment_id, p.landed_at AS payment_landed_at
FROM order_deliveries o
LEFT JOIN payment_deliveries p
    ON p.order_id = o.order_id AND p.status = 'SETTLED' AND p.order_id <> 'UNKNOWN_ORD'
   AND p.landed_at BETWEEN o.landed_at - INTERVAL 168 HOURS AND o.landed_at + INTERVAL 168 HOURS
WHERE o.client_source = 'CLIENT_C_CSV' AND order_status = 'COMPLETED'
