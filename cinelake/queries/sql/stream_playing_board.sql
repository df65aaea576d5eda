SELECT movie_id, title, vote_count, r.fetch_id,
       if(r.fetch_id IS NULL, NULL, count(position) OVER (PARTITION BY movie_id))::INTEGER AS cast_size,
       person_id AS lead_id, name AS lead_name
FROM stream_latest_movies
LEFT JOIN (
    SELECT movie_id, max(fetch_id) AS fetch_id FROM reply_rows
    WHERE source = 'credit_replies' AND accepted AND items IS NOT NULL
    GROUP BY movie_id) r USING (movie_id)
LEFT JOIN cast_members USING (movie_id)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY "order" NULLS LAST, position) = 1
