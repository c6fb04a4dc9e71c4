SELECT DISTINCT table_name, file_name, line_num, column_name,
       nullif(trim(string_split(value, '<--')[1], ' '), '') AS clean_value,
       nullif(trim(regexp_extract(value, '(?s)<--(.*)', 1), ' '), '') AS note
FROM bronze_cells WHERE contains(value, '<--')
