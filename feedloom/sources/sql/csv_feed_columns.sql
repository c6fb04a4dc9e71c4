SELECT feed, string_split(names, ',') AS expected FROM (VALUES
    ('client_a_customers', 'customer_id,first_name,last_name,email,loyalty_tier,signup_source,is_active'),
    ('client_a_orders', 'order_id,customer_id,order_date,order_status,channel'),
    ('client_a_products', 'sku,product_name,category,unit_price,currency,is_active'),
    ('client_c_customers', 'customer_id,customer_name,email,segment,is_active'),
    ('client_c_orders', 'order_id,customer_id,order_date,order_status'),
    ('client_c_products', 'sku,product_name,category,unit_price,currency,is_active'),
    ('client_c_payments', 'payment_id,order_id,payment_method,amount,currency,status')
) AS feeds(feed, names)
