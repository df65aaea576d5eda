WITH years AS (
    SELECT genre, first_year AS year, count(*) AS movies, avg(rating) AS avg_rating,
           coalesce(sum(gross_income), 0) AS total_gross
    FROM (
        SELECT unnest(genres) AS genre, first_year, rating, gross_income
        FROM distinct_rows
        WHERE genre_is_sound AND first_year IS NOT NULL)
    GROUP BY 1, 2)
SELECT y.*, if(b.total_gross > 0, y.total_gross / b.total_gross - 1, NULL) AS gross_growth,
       (sum(y.movies) OVER (PARTITION BY y.genre ORDER BY y.year))::BIGINT AS movies_so_far
FROM years y LEFT JOIN years b ON b.genre = y.genre AND b.year = y.year - 1
