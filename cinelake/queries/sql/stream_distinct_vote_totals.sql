SELECT key, count(*) AS messages, sum(vote_count)::DOUBLE AS total_vote_count
FROM (SELECT DISTINCT key, value, vote_count FROM feed_movies WHERE vote_count < 1000)
GROUP BY key
