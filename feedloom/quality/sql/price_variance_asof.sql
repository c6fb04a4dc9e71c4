SELECT f.client_source, transaction_id, f.sku, order_date, f.unit_price, p.unit_price AS list_price,
       if(f.currency = p.currency, f.unit_price - p.unit_price, NULL)::DECIMAL(10, 2) AS variance,
       CASE WHEN p.sku IS NULL THEN 'no_list_price' WHEN f.currency IS DISTINCT FROM p.currency THEN 'other_currency'
            WHEN f.unit_price IS NULL THEN 'no_price' WHEN variance = 0 THEN 'at_list'
            WHEN variance > 0 THEN 'above_list' ELSE 'below_list' END AS verdict
FROM fact_lines f
LEFT JOIN product_price_history p
    ON p.client_source[8] = f.client_source[8] AND p.sku = f.sku
   AND nullif(order_date, DATE '1900-01-01') >= valid_from::DATE AND order_date < coalesce(valid_to::DATE, 'infinity')
