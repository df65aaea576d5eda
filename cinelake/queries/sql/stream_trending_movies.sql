WITH windowed AS (
    SELECT id, msg_offset, sent_at, vote_count,
           time_bucket(INTERVAL 6 HOURS, sent_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM feed_movies
    WHERE id IS NOT NULL AND vote_count IS NOT NULL),
gains AS (
    SELECT window_start, id AS movie_id,
           last(vote_count ORDER BY sent_at, msg_offset)::BIGINT
               - first(vote_count ORDER BY sent_at, msg_offset) AS votes_gained
    FROM windowed
    GROUP BY 1, 2)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY votes_gained DESC, movie_id))::INTEGER
           AS place,
       movie_id, votes_gained
FROM gains
WHERE votes_gained > 0
QUALIFY place <= 10
