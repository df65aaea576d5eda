SELECT id, name, duration, gross_income,
       to_json(string_split(genre, ','))::VARCHAR AS genre,
       to_json(string_split(directors_id, ','))::VARCHAR AS directors_id,
       to_json(string_split(directors_name, ','))::VARCHAR AS directors_name
FROM clean_rows
