SELECT id,
       CASE WHEN stored = 0 THEN 'added' WHEN differing = '' THEN 'unchanged' ELSE 'changed' END
           AS change,
       if(stored > 0, differing, NULL) AS changed_columns, votes_gained, source_file
FROM (
    SELECT u.id, u.source_file, count(r.id) AS stored, u.votes::BIGINT - max(r.votes) AS votes_gained,
           concat_ws(',',
               max(if(u.name IS DISTINCT FROM r.name, 'name', NULL)),
               max(if(u.year IS DISTINCT FROM r.year, 'year', NULL)),
               max(if(u.rating IS DISTINCT FROM r.rating, 'rating', NULL)),
               max(if(u.certificate IS DISTINCT FROM r.certificate, 'certificate', NULL)),
               max(if(u.duration IS DISTINCT FROM r.duration, 'duration', NULL)),
               max(if(u.genre IS DISTINCT FROM r.genre, 'genre', NULL)),
               max(if(u.votes IS DISTINCT FROM r.votes, 'votes', NULL)),
               max(if(u.gross_income IS DISTINCT FROM r.gross_income, 'gross_income', NULL)),
               max(if(u.directors_id IS DISTINCT FROM r.directors_id, 'directors_id', NULL)),
               max(if(u.directors_name IS DISTINCT FROM r.directors_name, 'directors_name', NULL)),
               max(if(u.stars_id IS DISTINCT FROM r.stars_id, 'stars_id', NULL)),
               max(if(u.stars_name IS DISTINCT FROM r.stars_name, 'stars_name', NULL)),
               max(if(u.description IS DISTINCT FROM r.description, 'description', NULL))
           ) AS differing
    FROM newest_update_rows u LEFT JOIN movies_raw r ON u.id = r.id
    GROUP BY u.id, u.source_file, u.votes)
