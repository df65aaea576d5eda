SELECT id, name, year, rating, certificate, duration, genre, votes, gross_income,
       directors_id, directors_name, stars_id, stars_name, description
FROM distinct_rows
