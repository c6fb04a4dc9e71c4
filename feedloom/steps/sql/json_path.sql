SELECT file_name, record_pos, try_cast(element ->> '$.payment.total' AS DECIMAL(10, 2)) AS value FROM json_elements
