-- Read movie_objects from rated_items.
SELECT * EXCLUDE (fetch_id, position, person_id)
FROM cast_members SEMI JOIN movies_and_genres USING (movie_id)
