WITH accepted AS (
    SELECT msg_offset, id AS movie_id, sent_at, vote_count
    FROM feed_movies
    WHERE id IS NOT NULL AND vote_count IS NOT NULL
    QUALIFY sent_at = max(sent_at) OVER (PARTITION BY id ORDER BY msg_offset))
SELECT *, vote_count::BIGINT - lag(vote_count) OVER (PARTITION BY movie_id ORDER BY msg_offset)
           AS votes_gained
FROM accepted
QUALIFY votes_gained <> 0
