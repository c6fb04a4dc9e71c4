-- Each file without its banners and blank lines. A file with nothing else has no row.
SELECT file_format, file_name, string_agg(line_text, chr(10) ORDER BY line_num) AS body
FROM file_lineage WHERE kind = 'text' GROUP BY ALL
