SELECT * EXCLUDE (source_file, record_no, quoting_is_sound, cells)
         REPLACE (cells[4] AS rating, cells[8] AS votes)
FROM typed_csv_rows
