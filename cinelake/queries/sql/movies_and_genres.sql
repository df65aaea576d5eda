-- Read movie_objects from rated_items.
SELECT m.id AS movie_id, overview, popularity, vote_average, vote_count, video, original_title,
       release_date, adult, original_language, backdrop_path, title, poster_path,
       d.name AS genre_name
FROM (SELECT *, unnest(genre_ids) AS genre_id FROM feed_movies) m
LEFT JOIN genre_dim d ON d.id = genre_id
