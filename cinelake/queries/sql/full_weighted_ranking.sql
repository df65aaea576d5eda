WITH rated AS (
    SELECT id, rating, votes, avg(rating) OVER () AS prior_rating,
           (quantile_disc(votes, 0.5) OVER ())::DOUBLE AS prior_votes
    FROM distinct_rows
    WHERE rating IS NOT NULL AND votes > 0),
scored AS (
    SELECT id, rating, votes,
           votes / (votes + prior_votes) * rating
               + prior_votes / (votes + prior_votes) * prior_rating AS weighted_rating
    FROM rated)
SELECT *, rank() OVER (ORDER BY round(weighted_rating, 9) DESC) AS place,
       100 * place / count(*) OVER () AS top_percent
FROM scored
