SELECT 'top_100_movies' AS table_name, name AS label, id AS movie_id, weighted_rating AS measure
FROM top_100_movies
UNION ALL SELECT 'income_by_genre', genre, NULL, avg_gross_income FROM income_by_genre
UNION ALL SELECT 'directors_income', director_name, NULL, avg_gross_income FROM directors_income
UNION ALL SELECT 'movies_in_certificate_category', certificate, NULL, "count"
FROM movies_in_certificate_category
UNION ALL SELECT 'highest_grossing_movies', genre, id, gross_income FROM highest_grossing_movies
UNION ALL SELECT 'lowest_grossing_movies', genre, id, gross_income FROM lowest_grossing_movies
UNION ALL SELECT 'movie_duration_percentage', duration, NULL, percentage
FROM movie_duration_percentage
