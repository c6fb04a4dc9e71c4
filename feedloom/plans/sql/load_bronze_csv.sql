SELECT feed, file_name, line_num, landed_at,
       c[1] AS c1, c[2] AS c2, c[3] AS c3, c[4] AS c4, c[5] AS c5, c[6] AS c6, c[7] AS c7
FROM (SELECT *, nulled[:len(expected)] AS c FROM csv_lines WHERE accepted)
