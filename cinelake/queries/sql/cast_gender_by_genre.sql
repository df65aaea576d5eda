-- Read movie_objects from rated_items.
SELECT genre_name, coalesce(gender, 0) AS gender, count(*) AS roles,
       count(*) FILTER ("order" = 0) AS lead_roles, count(DISTINCT movie_id) AS movies,
       count(*) / sum(count(*)) OVER (PARTITION BY genre_name) * 100 AS percentage
FROM (SELECT DISTINCT movie_id, genre_name FROM movies_and_genres WHERE genre_name IS NOT NULL)
JOIN cast_members USING (movie_id)
GROUP BY 1, 2
