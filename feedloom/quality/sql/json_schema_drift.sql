WITH found AS (
    SELECT file_name, record_pos, landed_at,
           replace(regexp_replace(t.fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
           CASE WHEN t.type = 'VARCHAR' THEN 'string' WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(t.type) END AS json_type
    FROM (SELECT * FROM json_elements WHERE json_type(element) = 'OBJECT'), json_tree(element) t WHERE t.fullkey <> '$'
)
SELECT path, json_type, count(*) AS n_occurrences, count(DISTINCT (file_name, record_pos)) AS n_records,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(nullif(json_type, 'null')) OVER (PARTITION BY path) > 1 AS mixed
FROM found GROUP BY path, json_type
