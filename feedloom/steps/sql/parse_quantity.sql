SELECT file_name, record_pos, item_pos, d.quantity AS delivered, signed_quantity AS value
FROM explode_json_items d JOIN line_items USING (file_name, record_pos, item_pos) WHERE client_source = 'CLIENT_C_JSON'
