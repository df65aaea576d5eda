WITH uses AS (
    SELECT id, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS movies
    FROM (
        SELECT id, unnest(regexp_extract_all(lower(description), '[\pL\pM\pN]+')) AS word
        FROM distinct_rows)
    GROUP BY id, word)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, word)::INTEGER AS place,
       word, occurrences, movies, score
FROM (SELECT *, occurrences * ln((SELECT count(DISTINCT id) FROM uses) / movies) AS score FROM uses)
QUALIFY place <= 5
