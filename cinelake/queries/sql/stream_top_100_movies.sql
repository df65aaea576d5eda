WITH newest AS (
    SELECT * FROM feed_movies
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, msg_offset DESC) = 1),
scored AS (
    SELECT id AS movie_id, title, vote_average, vote_count,
           vote_count / (vote_count::DOUBLE + 250) * vote_average
               + 250 / (vote_count::DOUBLE + 250) * 7.0 AS weighted_rating
    FROM newest
    WHERE vote_average IS NOT NULL AND vote_count >= 0
      AND NOT EXISTS (
          SELECT 1 FROM genre_dim d
          WHERE d.name IN ('Adult', 'Game-Show', 'Animation') AND list_contains(genre_ids, d.id)))
SELECT (row_number() OVER (ORDER BY round(weighted_rating, 9) DESC, movie_id))::INTEGER AS place, *
FROM scored
QUALIFY place <= 100
