SELECT id, name, year, genre, rating, votes, weighted_rating, directors_id, directors_name
FROM described_rows
WHERE genre_is_sound AND NOT is_unranked
ORDER BY round(weighted_rating, 9) DESC NULLS LAST,
         id, name, year, genre, rating, votes, weighted_rating, directors_id, directors_name
LIMIT 100
