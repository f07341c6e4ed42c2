SELECT file_name AS source_file_name, strlen(csv_text) AS length FROM chicago_files WHERE csv_text != ''
