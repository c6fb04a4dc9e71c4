SELECT file_name, record_pos, e.path[length('Transaction/') + 1:] AS path,
       (row_number() OVER (PARTITION BY file_name, record_pos, e.path ORDER BY pos))::INT AS occurrence,
       text AS leaf_text
FROM xml_elements e
ANTI JOIN (SELECT file_name, record_pos, parent_pos AS pos FROM xml_elements) USING (file_name, record_pos, pos)
WHERE NOT regexp_full_match(e.path, 'Transaction(/TransactionID|/Payment(/Method|/Amount)?'
    || '|/Order(/OrderID|/OrderDate|/Customer(/CustomerID|/Email|/Name(/FirstName|/LastName)?)?)?'
    || '|/Items(/Item(/SKU|/Description|/Quantity|/UnitPrice)?)?)?')
