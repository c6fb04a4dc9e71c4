SELECT 'CLIENT_A_XML' AS client_source, 'xml' AS file_format, * FROM xml_files
UNION ALL SELECT 'CLIENT_C_JSON', 'json', * FROM json_files
