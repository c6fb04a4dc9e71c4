WITH lines AS (
    SELECT DISTINCT file_name, line_num,
           CASE WHEN line_text LIKE '----- START%' OR line_text LIKE '----- END%' THEN NULL
                WHEN file_name LIKE 'json/%'
                    THEN regexp_replace(line_text, '^((?:[^"]|"(?:[^"\\]|\\.)*")*?)//.*$', '\1')
                WHEN trim(line_text, ' ') <> '' THEN line_text END AS kept
    FROM feed_lines
)
SELECT file_name, string_agg(kept, chr(10) ORDER BY line_num) AS document,
       count(*) AS n_lines, count(kept) AS n_kept,
       greatest(max(line_num), 0) - count(*) FILTER (line_num >= 1) AS n_missing
FROM lines GROUP BY file_name
