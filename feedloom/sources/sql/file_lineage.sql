WITH files AS (
    SELECT 'csv' AS file_format, file_name, content FROM csv_files
    UNION ALL SELECT 'xml', file_name, content FROM xml_files
    UNION ALL SELECT 'json', file_name, content FROM json_files
), split AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '\r?\n$', ''), '\r?\n') AS lines
    FROM files WHERE content <> ''
)
SELECT file_format, file_name, line_num, nullif(line, '') AS line_text,
       CASE WHEN line LIKE '----- START%' OR line LIKE '----- END%' THEN 'banner'
            WHEN trim(line, ' ') = '' THEN 'blank' ELSE 'text' END AS kind
FROM (SELECT file_format, file_name, generate_subscripts(lines, 1) AS line_num, unnest(lines) AS line FROM split)
