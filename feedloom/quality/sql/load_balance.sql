WITH events AS (
    SELECT client_source, file_name, 'file' AS event FROM transaction_files
    UNION ALL SELECT client_source, file_name, if(n_items = 0, 'itemless', 'record') FROM transaction_records
    UNION ALL SELECT client_source, file_name, outcome FROM line_item_audit
    UNION ALL SELECT client_source, file_name, 'unreadable'
              FROM load_rejects JOIN transaction_files USING (file_format, file_name) WHERE reason <> 'items_not_array'
)
SELECT client_source, file_name, count(*) FILTER (event IN ('record', 'itemless')) AS n_records,
       count(*) FILTER (event = 'unreadable') AS n_unreadable, count(*) FILTER (event = 'itemless') AS n_itemless,
       count(*) FILTER (event IN ('no_id', 'duplicate', 'kept')) AS n_items,
       count(*) FILTER (event = 'no_id') AS n_no_id,
       count(*) FILTER (event = 'duplicate') AS n_duplicate, count(*) FILTER (event = 'kept') AS n_kept
FROM events GROUP BY ALL
