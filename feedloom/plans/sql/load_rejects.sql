SELECT 'csv' AS file_format, file_name, line_num AS reject_pos, 'bad_quote' AS reason, line_text AS raw_text
FROM csv_lines WHERE NOT accepted
UNION ALL SELECT 'csv', file_name, 0, 'unknown_feed', content FROM csv_files ANTI JOIN csv_feed_columns USING (feed)
UNION ALL SELECT 'xml', file_name, record_pos, 'malformed_record', raw_data FROM xml_records WHERE NOT well_formed
UNION ALL SELECT 'json', file_name, 0, 'invalid_document', content FROM json_documents WHERE document IS NULL
UNION ALL SELECT 'json', file_name, record_pos, 'not_an_object', NULL
          FROM json_elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
UNION ALL SELECT 'json', file_name, record_pos, 'items_not_array', NULL
          FROM json_elements WHERE json_type(element, '$.items') NOT IN ('ARRAY', 'NULL')
