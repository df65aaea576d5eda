SELECT movie_id, position, fetch_id, person_id, name, "character", "order" AS billing_order
FROM cast_members
