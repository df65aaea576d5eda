SELECT id AS movie_id, title, release_date, original_language, popularity, vote_average, vote_count,
       min(sent_at) OVER (PARTITION BY id) AS first_seen, sent_at AS last_seen,
       count(*) OVER (PARTITION BY id) AS messages
FROM feed_movies
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, msg_offset DESC) = 1
