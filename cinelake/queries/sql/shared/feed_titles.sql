SELECT movie_id, title, vote_average, nullif(lower(trim(title, ' ')), '') AS text,
       try_cast(regexp_extract(release_date, '[0-9]{4}') AS INTEGER) AS first_year
FROM stream_latest_movies
