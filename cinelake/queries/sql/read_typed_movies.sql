SELECT * EXCLUDE (source_file, record_no, quoting_is_sound, cells) FROM typed_csv_rows
