SELECT file_name, record_pos, customer_key AS value FROM delivered_records WHERE client_source = 'CLIENT_A_XML'
