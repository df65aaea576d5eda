SELECT file_name, record_no,
       regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",][^,]*)?,)+') AS quoting_is_sound,
       [nullif(CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
        FOR c IN regexp_extract_all(',' || csv_text, ',((?:"(?:[^"]|"")*")?[^,]*)', 1)] AS cells
FROM movie_csv_records
WHERE record_no <> 1 AND NOT regexp_full_match(csv_text, ' *')
