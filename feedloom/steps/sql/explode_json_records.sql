SELECT file_name, record_pos, transaction_id, n_items FROM transaction_records WHERE client_source = 'CLIENT_C_JSON'
