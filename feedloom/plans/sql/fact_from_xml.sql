SELECT * FROM fact_lines WHERE client_source = 'CLIENT_A_XML'
