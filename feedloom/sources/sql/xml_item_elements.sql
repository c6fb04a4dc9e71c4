-- The elements of the well-formed records, each with the number of items that began before it.
SELECT *, (count(*) FILTER (path = 'Transaction/Items/Item') OVER so_far)::INT AS item_pos
FROM xml_elements WINDOW so_far AS (PARTITION BY file_name, record_pos ORDER BY pos)
