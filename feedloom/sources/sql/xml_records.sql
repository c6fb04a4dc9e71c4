SELECT file_name, record_pos, raw_data, well_formed
FROM xml_record_texts JOIN (
    SELECT file_name, record_pos,
           sum(step) = 0 AND bool_and(kind <> 'broken' AND (pos = 1 OR depth > 0)
                                      AND (kind <> 'end' OR name IS NOT DISTINCT FROM parent_name)) AS well_formed
    FROM xml_nodes GROUP BY ALL
) USING (file_name, record_pos)
