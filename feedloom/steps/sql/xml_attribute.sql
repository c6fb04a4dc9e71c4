SELECT file_name, record_pos, currency AS value FROM delivered_records WHERE client_source = 'CLIENT_A_XML'
