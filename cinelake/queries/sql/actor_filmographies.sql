WITH roles AS (SELECT DISTINCT movie_id, person_id FROM cast_members WHERE person_id IS NOT NULL),
fellows AS (
    SELECT a.person_id, count(DISTINCT b.person_id) - 1 AS co_stars
    FROM roles a JOIN roles b USING (movie_id)
    GROUP BY 1)
SELECT person_id, min(name) AS name, count(DISTINCT movie_id) AS movies,
       count(DISTINCT movie_id) FILTER ("order" = 0) AS lead_movies, co_stars,
       array_to_string(list_sort(list(DISTINCT movie_id)), ',') AS movie_ids
FROM cast_members JOIN fellows USING (person_id)
GROUP BY person_id, co_stars
