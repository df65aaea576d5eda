SELECT date_trunc('hour', sent_at) AS hour_start, key, count(*) AS messages,
       sum(vote_count)::DOUBLE AS total_vote_count
FROM feed_movies
WHERE vote_count < 1000
GROUP BY 1, 2
