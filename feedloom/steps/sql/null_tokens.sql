SELECT file_name, line_num, generate_subscripts(fields, 1)::INT AS field_pos,
       unnest(fields) AS delivered, unnest(nulled) AS value
FROM csv_data_lines WHERE accepted
