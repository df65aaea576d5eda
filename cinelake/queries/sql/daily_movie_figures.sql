WITH used AS (
    SELECT *, sent_at::DATE AS day FROM feed_movies WHERE id IS NOT NULL AND vote_count >= 0),
calendar AS (
    SELECT id, unnest(generate_series(min(day), (SELECT max(day) FROM used), INTERVAL 1 DAY))::DATE
               AS as_of_date
    FROM used GROUP BY id)
SELECT id AS movie_id, as_of_date,
       count(*) FILTER (day = as_of_date) OVER (PARTITION BY id, as_of_date) AS messages,
       vote_count, vote_average, popularity, (as_of_date - day)::INTEGER AS age_days
FROM calendar JOIN used USING (id)
WHERE day <= as_of_date
QUALIFY row_number() OVER (PARTITION BY id, as_of_date ORDER BY sent_at DESC, msg_offset DESC) = 1
