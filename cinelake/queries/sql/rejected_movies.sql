SELECT * FROM (
    SELECT id, name, duration,
           CASE WHEN id IS NULL THEN 'missing_id'
                WHEN NOT starts_with(id, 'tt') THEN 'bad_id'
                WHEN duration IS NULL THEN 'missing_duration'
                WHEN NOT regexp_full_match(duration, '[0-9]+ min') THEN 'bad_duration'
                WHEN split_part(duration, ' ', 1)::DOUBLE NOT BETWEEN 1 AND 2147483647
                    THEN 'duration_out_of_range' END AS reason
    FROM movies_raw)
WHERE reason IS NOT NULL
