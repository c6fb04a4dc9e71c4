-- The readable records of both feeds, all text.
SELECT 'CLIENT_A_XML' AS client_source, file_name, record_pos, sender_id, landed_at,
       first(text ORDER BY pos) FILTER (path = 'Transaction/TransactionID') AS transaction_id,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Order/OrderID') AS order_id,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Order/Customer/CustomerID') AS customer_key,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Order/OrderDate') AS order_date,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Payment/Amount') AS total_amount,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Payment/Method') AS payment_method,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Order/Customer/Name/FirstName') AS first_name,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Order/Customer/Name/LastName') AS last_name,
       first(text ORDER BY pos) FILTER (path = 'Transaction/Order/Customer/Email') AS email,
       first(nullif(regexp_extract(token, '\scurrency\s*=\s*["'']\s*([^"'']*?)\s*["'']', 1), '') ORDER BY pos)
           FILTER (path = 'Transaction/Payment/Amount') AS currency,
       count(*) FILTER (path = 'Transaction/Items/Item') AS n_items
FROM xml_elements JOIN xml_files USING (file_name) GROUP BY ALL
UNION ALL
SELECT 'CLIENT_C_JSON', file_name, record_pos, sender_id, landed_at,
       element ->> '$.id', element ->> '$.order.id', element ->> '$.order.customer.id', element ->> '$.order.date',
       element ->> '$.payment.total', element ->> '$.payment.method',
       string_split(trim(element ->> '$.order.customer.name', ' '), ' ')[1],
       string_split(trim(element ->> '$.order.customer.name', ' ') || ' ', ' ')[2],
       trim(element ->> '$.order.customer.email', ' '), NULL, coalesce(json_array_length(element, '$.items'), 0)
FROM json_elements WHERE json_type(element) = 'OBJECT'
