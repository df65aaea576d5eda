-- Read movie_objects from rated_items.
SELECT * EXCLUDE (item) REPLACE (to_json(genre_ids)::VARCHAR AS genre_ids)
FROM feed_movies
WHERE json_type(item) <> 'NULL'
