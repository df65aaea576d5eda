SELECT genre_id, name AS genre_name, count(*) AS messages,
       sum(vote_count)::DOUBLE AS total_vote_count
FROM (SELECT vote_count, unnest(list_distinct(genre_ids)) AS genre_id FROM feed_movies)
LEFT JOIN genre_dim ON id = genre_id
WHERE vote_count < 1000
GROUP BY 1, 2
