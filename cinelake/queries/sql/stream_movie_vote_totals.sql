SELECT id AS movie_id, count(*) AS messages, sum(vote_count)::DOUBLE AS total_vote_count
FROM feed_movies
WHERE vote_count < 1000 AND id IS NOT NULL
GROUP BY id
