WITH declared AS (
    SELECT 'raw_' || feed AS table_name, unnest(expected) AS column_name FROM csv_feed_columns
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY table_name, column_name, value) AS frequency FROM bronze_cells
)
SELECT table_name, column_name, count(file_name) AS n_rows, count(file_name) - count(value) AS n_null,
       count(*) FILTER (trim(value, ' ') = '') AS n_blank,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS n_padded,
       count(*) FILTER (contains(value, '<--')) AS n_noted, count(DISTINCT value) AS n_distinct,
       max(length(value))::INT AS max_length, first(value ORDER BY frequency DESC, value) AS top_value,
       coalesce(max(frequency), 0) AS top_count
FROM declared LEFT JOIN counted USING (table_name, column_name) GROUP BY ALL
