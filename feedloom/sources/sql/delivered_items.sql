-- The items of the readable records of both feeds, all text.
WITH xml_items AS (
    SELECT file_name, record_pos, pos, row_number() OVER (PARTITION BY file_name, record_pos ORDER BY pos) AS item_pos
    FROM xml_elements WHERE path = 'Transaction/Items/Item'
), json_items AS (
    SELECT file_name, record_pos, generate_subscripts(items, 1) AS item_pos, unnest(items) AS item
    FROM (SELECT *, json_extract(element, '$.items[*]') AS items FROM json_elements)
)
SELECT 'CLIENT_A_XML' AS client_source, i.file_name, i.record_pos, i.item_pos::INT AS item_pos,
       first(text ORDER BY e.pos) FILTER (path LIKE '%/SKU') AS sku,
       first(text ORDER BY e.pos) FILTER (path LIKE '%/Description') AS description,
       first(text ORDER BY e.pos) FILTER (path LIKE '%/Quantity') AS quantity,
       first(text ORDER BY e.pos) FILTER (path LIKE '%/UnitPrice') AS unit_price,
       NULL::VARCHAR AS currency
FROM xml_items i
LEFT JOIN xml_elements e ON e.file_name = i.file_name AND e.record_pos = i.record_pos AND e.parent_pos = i.pos
GROUP BY i.file_name, i.record_pos, i.item_pos
UNION ALL
SELECT 'CLIENT_C_JSON', file_name, record_pos, item_pos::INT, item ->> '$.sku', item ->> '$.description',
       item ->> '$.qty', item ->> '$.price.amount', item ->> '$.price.currency'
FROM json_items
