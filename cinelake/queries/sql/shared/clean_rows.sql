SELECT id, name, year, rating, certificate,
       try_cast(split_part(duration, ' ', 1) AS INTEGER) AS duration,
       replace(genre, ' ', '') AS genre,
       votes,
       CASE WHEN regexp_full_match(replace(gross_income, ',', ''),
                                   ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(replace(gross_income, ',', '') AS DOUBLE) END AS gross_income,
       replace(directors_id, ' ', '') AS directors_id,
       replace(directors_name, ' ', '') AS directors_name,
       stars_id, stars_name, description
FROM raw_rows r
WHERE starts_with(id, 'tt')
  AND regexp_full_match(r.duration, '[0-9]+ min')
  AND try_cast(split_part(r.duration, ' ', 1) AS INTEGER) > 0
