SELECT * EXCLUDE (sent_at, value, item) REPLACE (to_json(genre_ids)::VARCHAR AS genre_ids)
FROM feed_movies
WHERE vote_count < 1000
