SELECT file_name, line_num, is_active AS delivered,
       CASE WHEN regexp_matches(delivered, '(?i)^ *(true|t|yes|y|on|1) *(<--|$)') THEN true
            WHEN regexp_matches(delivered, '(?i)^ *(false|f|no|n|off|0) *(<--|$)') THEN false END AS value
FROM raw_client_c_customers
