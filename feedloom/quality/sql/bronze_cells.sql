-- Every business field of the seven raw tables.
SELECT 'raw_client_a_customers' AS table_name, * FROM raw_client_a_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
UNION ALL SELECT 'raw_client_a_orders', * FROM raw_client_a_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
UNION ALL SELECT 'raw_client_a_products', * FROM raw_client_a_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
UNION ALL SELECT 'raw_client_c_customers', * FROM raw_client_c_customers
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
UNION ALL SELECT 'raw_client_c_orders', * FROM raw_client_c_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
UNION ALL SELECT 'raw_client_c_products', * FROM raw_client_c_products
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
UNION ALL SELECT 'raw_client_c_payments', * FROM raw_client_c_payments
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, line_num, landed_at))))
