SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY round(weighted_rating, 9) DESC, id))::INTEGER
           AS place,
       id, name, weighted_rating
FROM (
    SELECT unnest(genres) AS genre, id, name, weighted_rating
    FROM distinct_rows
    WHERE genre_is_sound AND NOT is_unranked AND rating IS NOT NULL AND votes >= 0)
QUALIFY place <= 10
