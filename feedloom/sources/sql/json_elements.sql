SELECT file_name, sender_id, landed_at, generate_subscripts(elements, 1)::INT AS record_pos, unnest(elements) AS element
FROM (SELECT *, json_extract(document, '$.transactions[*]') AS elements FROM json_documents)
