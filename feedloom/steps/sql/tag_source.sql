SELECT *, 'CLIENT_A_CSV' AS client_source FROM raw_client_a_products
UNION ALL SELECT *, 'CLIENT_C_CSV' FROM raw_client_c_products
