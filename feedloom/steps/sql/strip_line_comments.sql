SELECT file_name, line_num, line_text, regexp_replace(line_text, '^((?:[^"]|"(?:[^"\\]|\\.)*")*?)//.*$', '\1') AS value
FROM file_lineage WHERE file_format = 'json'
