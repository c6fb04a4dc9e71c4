SELECT file_name, valid FROM json_file_summaries
