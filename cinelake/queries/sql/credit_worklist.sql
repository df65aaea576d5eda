-- Read movie_objects from rated_items.
SELECT id::VARCHAR AS movie_id, row_number() OVER (ORDER BY id::VARCHAR) AS position,
       count(fetch_id) AS attempts,
       coalesce(bool_or(accepted AND items IS NOT NULL), false) AS has_credits
FROM (SELECT DISTINCT id FROM feed_movies WHERE id IS NOT NULL AND len(genre_ids) > 0)
LEFT JOIN reply_rows r ON r.movie_id = id
GROUP BY id
