WITH pieces AS (
    SELECT file_name, regexp_replace(body, '(?s)<!--.*?-->', '', 'g') AS text,
           regexp_extract_all(text, '<Transaction(?:\s[^<>]*)?/?>') AS starts,
           regexp_split_to_array(text, '<Transaction(?:\s[^<>]*)?/?>')[2:] AS rests
    FROM file_bodies WHERE file_format = 'xml'
), records AS (
    SELECT file_name, generate_subscripts(starts, 1) AS pos, unnest(starts) AS tag, unnest(rests) AS rest FROM pieces
)
SELECT file_name, pos::INT AS record_pos,
       if(tag LIKE '%/>', tag,
          regexp_replace(tag || regexp_replace(rest, '(?s)(</Transaction\s*>).*', '\1'), '\s+$', '')) AS raw_data
FROM records
