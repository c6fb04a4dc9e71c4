SELECT client_source, file_name, record_pos, item_pos, transaction_id, sku, description,
       signed_quantity, signed_unit_price, signed_total,
       CASE WHEN NOT eligible THEN 'no_id' WHEN place = 1 THEN 'kept' ELSE 'duplicate' END AS outcome,
       if(eligible, first(file_name) OVER copies, NULL) AS kept_file_name,
       if(eligible, first(record_pos) OVER copies, NULL) AS kept_record_pos
FROM line_items WINDOW copies AS (PARTITION BY client_source, transaction_id, sku ORDER BY place)
