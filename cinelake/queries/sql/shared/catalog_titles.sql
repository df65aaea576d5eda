SELECT id, rating, votes, nullif(lower(trim(name, ' ')), '') AS text, first_year FROM distinct_rows
