-- The data lines of known feeds.
SELECT * FROM csv_headers JOIN csv_data_lines USING (file_name)
