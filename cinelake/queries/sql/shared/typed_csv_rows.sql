SELECT cells[1] AS id, cells[2] AS name, cells[3] AS year,
       CASE WHEN regexp_full_match(cells[4],
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(cells[4] AS DOUBLE) END AS rating,
       cells[5] AS certificate, cells[6] AS duration, cells[7] AS genre,
       CASE WHEN regexp_full_match(cells[8], '[+-]?[0-9]+')
            THEN try_cast(cells[8] AS INTEGER) END AS votes,
       cells[9] AS gross_income, cells[10] AS directors_id, cells[11] AS directors_name,
       cells[12] AS stars_id, cells[13] AS stars_name, cells[14] AS description,
       file_name AS source_file, record_no, quoting_is_sound, cells
FROM csv_rows
