WITH counted AS (
    SELECT 'xml' AS file_format, file_name, landed_at < '2024-07-01' AS in_first_run,
           count(*) FILTER (well_formed) AS n_loaded, count(*) FILTER (NOT well_formed) AS n_rejected
    FROM xml_files LEFT JOIN xml_records USING (file_name) GROUP BY ALL
    UNION ALL
    SELECT 'json', file_name, landed_at < '2024-07-01', (document IS NOT NULL)::INT, (document IS NULL)::INT
    FROM json_documents
)
SELECT *, if(n_loaded > 0, if(n_rejected > 0, 'partial', 'loaded'), if(n_rejected > 0, 'failed', 'empty')) AS status
FROM counted
