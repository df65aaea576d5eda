SELECT * EXCLUDE (record_no)
FROM update_rows
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, record_no DESC) = 1
