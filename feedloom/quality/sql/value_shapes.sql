WITH shaped AS (
    SELECT *, regexp_replace(regexp_replace(value, '[\pL\pM]+( [\pL\pM]+)*', 'a', 'g'), '[0-9]+', '9', 'g') AS shape
    FROM bronze_cells WHERE value IS NOT NULL
)
SELECT table_name, column_name, shape, count(*) AS n_values,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share, min(value) AS example
FROM shaped GROUP BY table_name, column_name, shape
