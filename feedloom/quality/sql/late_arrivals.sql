WITH firsts AS (
    SELECT DISTINCT ON (client_source, transaction_id) *, (landed_at::DATE - order_date)::INT AS lag
    FROM transaction_records WHERE transaction_id <> '' ORDER BY landed_at, file_name, record_pos
), months AS (
    SELECT client_source, date_trunc('month', order_date)::DATE AS order_month, count(*) AS n_transactions,
           count(*) FILTER (lag < 0) AS n_future, count(*) FILTER (lag > 7) AS n_late,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS lags
    FROM firsts WHERE order_date <> '1900-01-01' GROUP BY ALL
)
SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag, lags[(len(lags) * 95 + 99) // 100] AS p95_lag,
       lags[-1] AS max_lag
FROM months
