WITH gaps AS (
    SELECT id, msg_offset, sent_at, popularity,
           sent_at - lag(sent_at) OVER (PARTITION BY id ORDER BY sent_at, msg_offset) AS gap
    FROM feed_movies
    WHERE id IS NOT NULL),
runs AS (
    SELECT *, sum(if(gap > INTERVAL 6 HOURS, 1, 0))
               OVER (PARTITION BY id ORDER BY sent_at, msg_offset) AS run
    FROM gaps)
SELECT id AS movie_id, min(sent_at) AS run_start, max(sent_at) AS run_end, count(*) AS messages,
       max(popularity) AS peak_popularity
FROM runs
GROUP BY id, run
