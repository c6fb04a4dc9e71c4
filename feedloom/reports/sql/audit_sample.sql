SELECT client_source, currency, transaction_id, total_amount,
       sum(total_amount) OVER (peers ORDER BY transaction_id) AS running_total,
       ((running_total * 10000)::HUGEINT // (sum(total_amount * 100) OVER peers)::HUGEINT
        - ((running_total - total_amount) * 10000)::HUGEINT // (sum(total_amount * 100) OVER peers)::HUGEINT)::INT
            AS hits
FROM transaction_totals WHERE total_amount > 0 AND currency IS NOT NULL
WINDOW peers AS (PARTITION BY client_source, currency) QUALIFY hits > 0
