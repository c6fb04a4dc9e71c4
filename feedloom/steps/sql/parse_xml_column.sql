SELECT file_name, record_pos, well_formed FROM xml_records
