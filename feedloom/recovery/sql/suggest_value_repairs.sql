WITH judged AS (
    SELECT *, regexp_replace(delivered, '^\s+|\s+$', '', 'g') AS bare,
           CASE WHEN reason = 'bad_date' THEN
               CASE WHEN bare SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'padding'
                    WHEN delivered SIMILAR TO '\d{4}-\d\d-\d\d[T ]\d\d:\d\d\S*' THEN 'time_of_day'
                    WHEN delivered SIMILAR TO '\d\d\.\d\d\.\d{4}' THEN 'day_first'
                    WHEN delivered SIMILAR TO '\d{4}[./]\d\d[./]\d\d' THEN 'year_first' END
           WHEN reason = 'not_a_number' THEN
               CASE WHEN bare SIMILAR TO '[+-]?\d+(\.\d+)?' THEN 'padding'
                    WHEN delivered SIMILAR TO '[+-]?(\p{Sc} ?[+-]?[\d.]+|[\d.]+ ?\p{Sc})' THEN 'currency_symbol'
                    WHEN delivered SIMILAR TO '[+-]?\d{1,3}(,\d{3})+\.\d+' THEN 'grouping'
                    WHEN delivered SIMILAR TO '[+-]?(\d+|\d{1,3}(\.\d{3})+),\d\d?' THEN 'decimal_comma' END
           END AS rule,
           if(rule = 'decimal_comma', translate(bare, ',.', '.'), regexp_replace(bare, '[^\d.+-]', '', 'g')) AS number
    FROM type_violations
)
SELECT * EXCLUDE (reason, bare, number),
       CASE WHEN rule = 'day_first' THEN try_strptime(bare, '%d.%m.%Y')::DATE::VARCHAR
            WHEN reason = 'bad_date' THEN try_cast(translate(bare[:10], './', '--') AS DATE)::VARCHAR
            WHEN column_name = 'quantity' THEN try_cast(number AS BIGINT)::VARCHAR
            ELSE try_cast(number AS DECIMAL(10, 2))::VARCHAR END AS suggested
FROM judged WHERE rule IS NOT NULL AND suggested IS NOT NULL
