WITH counted AS (
    SELECT h.feed, file_name, h.header, h.expected, count(line_num) AS n_rows,
           count(*) FILTER (len(fields) < len(h.header)) AS n_short,
           count(*) FILTER (len(fields) > len(h.header)) AS n_long
    FROM csv_headers h LEFT JOIN (SELECT * FROM csv_lines WHERE accepted) USING (file_name) GROUP BY ALL
)
SELECT feed, file_name,
       CASE WHEN len(header) = 0 THEN 'no_header' WHEN header = expected THEN 'exact'
            WHEN header[:len(expected)] = expected THEN 'extended'
            WHEN NOT list_has_all(header, expected) THEN 'incomplete' ELSE 'reordered' END AS verdict,
       coalesce(array_to_string([n FOR n IN expected IF NOT list_contains(header, n)], ','), '') AS missing_columns,
       coalesce(array_to_string([n FOR n IN header IF NOT list_contains(expected, n)], ','), '') AS extra_columns,
       file_name IN (SELECT file_name FROM file_lineage WHERE file_format = 'csv' AND line_text LIKE '----- END%')
           AS has_end_banner,
       n_rows, n_short, n_long
FROM counted
