WITH measured AS (
    SELECT * FROM (
        SELECT id, genre, unnest(['duration', 'gross_income', 'rating', 'votes']) AS measure,
               unnest([duration, gross_income, rating, votes]) AS value
        FROM (
            SELECT * REPLACE (unnest(list_append(genres, NULL)) AS genre)
            FROM distinct_rows WHERE genre_is_sound))
    WHERE value > 0 AND isfinite(value)),
points AS (
    SELECT a.genre, a.measure AS measure_a, b.measure AS measure_b, a.value AS x, b.value AS y,
           [a.genre, a.measure, b.measure] AS sample_of
    FROM measured a JOIN measured b
      ON a.id = b.id AND a.genre IS NOT DISTINCT FROM b.genre AND a.measure < b.measure)
SELECT genre, measure_a, measure_b, count(*) AS movies,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rank_x, rank_y), NULL) AS spearman
FROM (
    SELECT *,
           rank() OVER (PARTITION BY sample_of ORDER BY x)
               + count(*) OVER (PARTITION BY sample_of, x) / 2 AS rank_x,
           rank() OVER (PARTITION BY sample_of ORDER BY y)
               + count(*) OVER (PARTITION BY sample_of, y) / 2 AS rank_y
    FROM points)
GROUP BY genre, measure_a, measure_b
