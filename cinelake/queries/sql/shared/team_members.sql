SELECT id, unnest(list_distinct(directors || stars)) AS person_id FROM distinct_rows
