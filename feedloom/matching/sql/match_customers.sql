-- DuckDB's own edit distance counts bytes, so single edits are tried at every code point instead.
WITH named AS (
    SELECT *, lower(first_name) AS name FROM dim_customers WHERE first_name <> '' AND last_name <> ''
)
SELECT a.customer_key AS customer_key_a, c.customer_key AS customer_key_c, (a.name <> c.name)::INT AS name_distance,
       lower(a.email) = lower(c.email) AS same_email
FROM named a JOIN named c ON lower(a.last_name) = lower(c.last_name)
WHERE a.client_source = 'CLIENT_A_CSV' AND c.client_source = 'CLIENT_C_CSV'
  AND list_bool_or([
      left(a.name, i) = left(c.name, i)
      AND (a.name[i + 2:] IN (c.name[i + 1:], c.name[i + 2:]) OR a.name[i + 1:] = c.name[i + 2:])
      FOR i IN range(length(a.name) + 1)])
