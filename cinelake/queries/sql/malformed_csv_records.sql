SELECT * FROM (
    SELECT source_file AS file_name, record_no,
           if(quoting_is_sound, len(cells)::INTEGER, NULL) AS cell_count,
           CASE WHEN NOT quoting_is_sound THEN 'bad_quoting'
                WHEN len(cells) < 14 THEN 'too_few_cells'
                WHEN len(cells) > 14 THEN 'too_many_cells'
                WHEN cells[4] IS NOT NULL AND rating IS NULL THEN 'bad_rating'
                WHEN cells[8] IS NOT NULL AND votes IS NULL THEN 'bad_votes' END AS problem
    FROM typed_csv_rows)
WHERE problem IS NOT NULL
