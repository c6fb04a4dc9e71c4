SELECT file_name, line_num, line_text FROM file_lineage WHERE file_format = 'json' AND kind <> 'banner'
