WITH found AS (
    SELECT file_name, record_pos, path FROM xml_elements
    UNION ALL
    SELECT file_name, record_pos,
           path || '/@' || unnest(regexp_extract_all(token, '([^\s=]+)\s*=\s*("[^"]*"|''[^'']*'')', 1))
    FROM xml_elements
)
SELECT path, count(*) AS n_occurrences, count(DISTINCT (file_name, record_pos)) AS n_records,
       count(DISTINCT file_name) AS n_files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       regexp_full_match(path, 'Transaction(/TransactionID|/Order(/OrderID|/OrderDate|/Customer(/CustomerID)?)?'
           || '|/Items(/Item(/SKU|/Quantity|/UnitPrice)?)?|/Payment(/Method|/Amount(/@currency)?)?)?') AS used
FROM found JOIN xml_files USING (file_name) GROUP BY path
