-- Every delivered item as a typed line, with its place among the copies of its key.
WITH typed AS (
    SELECT r.*, item_pos, sku, description, coalesce(i.currency, d.currency) AS delivered_currency,
           try_cast(try_cast(i.quantity AS DECIMAL(38, 0)) AS BIGINT) AS signed_quantity,
           try_cast(i.unit_price AS DECIMAL(10, 2)) AS signed_unit_price,
           try_cast(d.total_amount AS DECIMAL(10, 2)) AS signed_total
    FROM transaction_records r
    JOIN delivered_records d USING (client_source, file_name, record_pos)
    JOIN delivered_items i USING (client_source, file_name, record_pos)
)
SELECT *, abs(signed_quantity) AS quantity, abs(signed_unit_price) AS unit_price,
       if(length(delivered_currency) > 3, NULL, coalesce(delivered_currency, 'USD')) AS currency,
       'COMPLETED' AS transaction_status, client_source = 'CLIENT_C_JSON' OR transaction_id IS NOT NULL AS eligible,
       rank() OVER (PARTITION BY client_source, transaction_id, sku
                    ORDER BY total_amount DESC NULLS LAST, file_name, record_pos, item_pos) AS place
FROM typed
