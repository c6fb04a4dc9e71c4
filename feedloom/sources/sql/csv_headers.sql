-- The files of known feeds, with the expected and the delivered column names.
SELECT feed, f.file_name, landed_at, expected,
       coalesce([trim(name, ' ') FOR name IN string_split(lower(line_text), ',')], []) AS header
FROM csv_files f JOIN csv_feed_columns USING (feed)
LEFT JOIN file_lineage l ON l.file_format = 'csv' AND l.file_name = f.file_name AND l.line_num = 2
