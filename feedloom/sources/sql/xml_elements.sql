-- Every element of the well-formed records, with its path, start tag and decoded, trimmed text.
WITH RECURSIVE elements AS (
    SELECT * FROM xml_nodes
    SEMI JOIN (SELECT * FROM xml_records WHERE well_formed) USING (file_name, record_pos)
    WHERE kind IN ('start', 'empty')
), walked AS (
    SELECT file_name, record_pos, pos, parent_pos, token, name AS path FROM elements WHERE pos = 1
    UNION ALL
    SELECT e.file_name, e.record_pos, e.pos, e.parent_pos, e.token, w.path || '/' || e.name
    FROM elements e JOIN walked w ON e.file_name = w.file_name AND e.record_pos = w.record_pos AND e.parent_pos = w.pos
), decoded AS (
    SELECT *, if(kind = 'cdata', token[10:-4], array_to_string([
               CASE WHEN p LIKE '&#x%' THEN chr(('0x' || p[4:-2])::INT) WHEN p LIKE '&#%' THEN chr(p[3:-2]::INT)
                    WHEN p = '&amp;' THEN '&' WHEN p = '&lt;' THEN '<' WHEN p = '&gt;' THEN '>'
                    WHEN p = '&quot;' THEN '"' WHEN p = '&apos;' THEN '''' ELSE p END
               FOR p IN regexp_extract_all(token, '&[^;]*;|[^&]+')], '')) AS piece
    FROM xml_nodes WHERE kind IN ('text', 'cdata')
), texts AS (
    SELECT file_name, record_pos, parent_pos AS owner,
           string_agg(piece, '' ORDER BY pos) AS text FROM decoded GROUP BY ALL
)
SELECT w.*, nullif(regexp_replace(text, '^\s+|\s+$', '', 'g'), '') AS text
FROM walked w LEFT JOIN texts t ON w.file_name = t.file_name AND w.record_pos = t.record_pos AND w.pos = t.owner
