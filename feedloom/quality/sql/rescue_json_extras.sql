WITH scalars AS (
    SELECT file_name, record_pos, t.id,
           replace(regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           if(t.type = 'DOUBLE', regexp_replace(t.value, '\.0$', ''), t.value ->> '$') AS leaf_text
    FROM (SELECT * FROM json_elements WHERE json_type(element) = 'OBJECT'), json_tree(element) t
    WHERE t.type NOT IN ('OBJECT', 'ARRAY')
)
SELECT file_name, record_pos, path,
       (row_number() OVER (PARTITION BY file_name, record_pos, path ORDER BY id))::INT AS occurrence, leaf_text
FROM scalars
WHERE path NOT SIMILAR TO 'id|order(\.(id|date|customer(\.(id|name|email))?))?|payment(\.(method|total))?'
  AND path NOT SIMILAR TO 'items(\[\](\.(sku|description|qty|price(\.(amount|currency))?))?)?'
