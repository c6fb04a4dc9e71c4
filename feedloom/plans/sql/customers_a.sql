SELECT * FROM customer_deliveries WHERE client_source = 'CLIENT_A_CSV'
