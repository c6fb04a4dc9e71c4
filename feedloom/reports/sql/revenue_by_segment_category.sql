SELECT currency, grouping(client_source, customer_segment, category)::INT AS subtotal_level,
       client_source, customer_segment, category, count(*) AS n_lines,
       count(DISTINCT nullif(customer_key, 'UNKNOWN_CUST')) AS n_customers, coalesce(sum(line_amount), 0) AS revenue
FROM star_view GROUP BY currency, CUBE (client_source, customer_segment, category)
