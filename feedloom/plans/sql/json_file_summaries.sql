SELECT file_name, document IS NOT NULL AS valid,
       if(json_type(document, '$.client') = 'VARCHAR', document ->> '$.client', NULL) AS client,
       if(json_type(document, '$.batchTimestamp') = 'VARCHAR', document ->> '$.batchTimestamp',
           NULL) AS batch_timestamp,
       if(valid, coalesce(json_array_length(document, '$.transactions'), 0), NULL)::BIGINT AS n_transactions
FROM json_documents
