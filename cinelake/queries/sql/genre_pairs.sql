WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS own, count(DISTINCT id) OVER () AS everything
    FROM (SELECT id, unnest(genres) AS genre, gross_income FROM distinct_rows WHERE genre_is_sound))
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies,
       count(*) * a.everything / (a.own * b.own) AS lift, avg(a.gross_income) AS avg_gross_income
FROM entries a JOIN entries b ON a.id = b.id AND a.genre < b.genre
GROUP BY a.genre, b.genre, a.own, b.own, a.everything
