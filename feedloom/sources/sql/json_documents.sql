-- One row per JSON file. The document is null unless it is strict JSON without repeated keys.
WITH cleaned AS (
    SELECT file_name, regexp_replace(body, '(?m)^((?:[^"\n]|"(?:[^"\\\n]|\\.)*")*?)//.*$', '\1', 'g') AS text
    FROM file_bodies WHERE file_format = 'json'
), parsed AS MATERIALIZED (
    SELECT file_name, text FROM cleaned
    WHERE json_valid(text)
      AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
), repeating AS (
    SELECT file_name FROM parsed, json_tree(text) t GROUP BY file_name, t.parent, t.key HAVING count(*) > 1
)
SELECT file_name, sender_id, landed_at, content, text::JSON AS document
FROM json_files LEFT JOIN (SELECT * FROM parsed ANTI JOIN repeating USING (file_name)) USING (file_name)
