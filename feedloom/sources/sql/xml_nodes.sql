-- The tags and runs of text of each record, each with the start tag of the element it lies in.
WITH split AS (
    SELECT file_name, record_pos, regexp_extract_all(raw_data, '(?s)<!\[CDATA\[.*?\]\]>|<[^<>]*>?|[^<]+') AS tokens
    FROM xml_record_texts
), classified AS (
    SELECT *, regexp_extract(token, '^</?([^\s/>]+)', 1) AS name,
           CASE WHEN token LIKE '<![CDATA[%]]>' THEN 'cdata'
                WHEN regexp_full_match(token, '([^<&]|&(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)+') THEN 'text'
                WHEN regexp_full_match(token, '</[\pL_][\pL\d_.:-]*\s*>') THEN 'end'
                WHEN regexp_full_match(token, '<[\pL_][\pL\d_.:-]*(\s+[\w.:-]+\s*=\s*("[^"]*"|''[^'']*''))*\s*/?>')
                    THEN if(token LIKE '%/>', 'empty', 'start')
                ELSE 'broken' END AS kind,
           CASE kind WHEN 'start' THEN 1 WHEN 'end' THEN -1 ELSE 0 END AS step
    FROM (SELECT file_name, record_pos, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token FROM split)
), nested AS (
    SELECT *, sum(step) OVER (PARTITION BY file_name, record_pos ORDER BY pos) - step AS depth FROM classified
), levels AS (
    SELECT * FROM nested
    UNION ALL BY NAME
    SELECT file_name, record_pos, pos, depth + 1 AS depth, pos AS opened_pos, name AS opened_name
    FROM nested WHERE kind = 'start'
)
SELECT * EXCLUDE (opened_pos, opened_name),
       last_value(opened_pos IGNORE NULLS) OVER same_depth AS parent_pos,
       last_value(opened_name IGNORE NULLS) OVER same_depth AS parent_name
FROM levels WINDOW same_depth AS (PARTITION BY file_name, record_pos, depth ORDER BY pos)
QUALIFY kind IS NOT NULL
