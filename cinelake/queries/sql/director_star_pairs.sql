SELECT director_id, star_id, count(*) AS movies, avg(rating) AS avg_rating,
       coalesce(sum(gross_income), 0) AS total_gross
FROM distinct_rows, unnest(directors) d(director_id), unnest(stars) s(star_id)
WHERE director_id <> star_id
GROUP BY 1, 2
HAVING count(*) >= 2
