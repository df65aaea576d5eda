SELECT director_id, id, (row_number() OVER career)::INTEGER AS movie_no, first_year AS year,
       first_year - lag(first_year) OVER career AS years_since_previous,
       rating - lag(rating) OVER career AS rating_change,
       avg(gross_income) OVER career AS avg_gross_so_far
FROM distinct_rows, unnest(directors) d(director_id)
WHERE first_year IS NOT NULL
WINDOW career AS (PARTITION BY director_id ORDER BY first_year, id)
