-- The data lines of all CSV files, with whether their quoting is sound and their unquoted fields.
SELECT file_name, line_num, line_text,
       regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+') AS accepted,
       [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
       [if(f IN ('', 'NULL', 'null', 'UNKNOWN'), NULL, f) FOR f IN fields] AS nulled
FROM file_lineage
WHERE file_format = 'csv' AND line_num > 2 AND kind = 'text' AND line_text NOT LIKE '-----%'
