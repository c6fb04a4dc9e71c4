SELECT transaction_id, sku, total_amount, client_source, file_name, record_pos, item_pos
FROM line_items WHERE eligible AND place = 1
