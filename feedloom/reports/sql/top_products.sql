WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, currency, category, sku,
           sum(quantity)::BIGINT AS units, sum(line_amount) AS revenue
    FROM star_view
    WHERE sku <> '' AND line_amount IS NOT NULL AND currency IS NOT NULL AND order_date <> '1900-01-01' GROUP BY ALL
)
SELECT order_month, currency, category, (row_number() OVER (peers ORDER BY revenue DESC, sku))::INT AS place,
       sku, units, revenue, revenue / nullif(sum(revenue) OVER peers, 0) AS share
FROM sales WINDOW peers AS (PARTITION BY order_month, currency, category) QUALIFY place <= 10
