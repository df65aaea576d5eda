WITH entries AS (
    SELECT unnest(genres) AS genre, certificate, duration_class, rating, gross_income
    FROM distinct_rows
    WHERE genre_is_sound)
SELECT 'g' || if(grouping(certificate) = 0, 'c', '-') || if(grouping(duration_class) = 0, 'd', '-')
           AS level,
       genre, certificate, duration_class, count(*) AS movies, avg(rating) AS avg_rating,
       avg(gross_income) AS avg_gross_income
FROM entries
GROUP BY genre, CUBE (certificate, duration_class)
UNION ALL
SELECT '-' || if(grouping(certificate) = 0, 'c', '-') || if(grouping(duration_class) = 0, 'd', '-'),
       NULL, certificate, duration_class, count(*), avg(rating), avg(gross_income)
FROM distinct_rows
WHERE genre_is_sound
GROUP BY CUBE (certificate, duration_class)
HAVING count(*) > 0
