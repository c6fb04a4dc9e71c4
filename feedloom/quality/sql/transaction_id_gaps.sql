WITH numbers AS (
    SELECT DISTINCT client_source, digits::BIGINT AS number
    FROM (SELECT *, regexp_extract(trim(transaction_id, ' '), '[0-9]+$') AS digits FROM transaction_records)
    WHERE length(digits) BETWEEN 1 AND 18
)
SELECT client_source, number + 1 AS gap_start,
       lead(number) OVER (PARTITION BY client_source ORDER BY number) - 1 AS gap_end, gap_end - number AS n_missing
FROM numbers QUALIFY n_missing > 0
