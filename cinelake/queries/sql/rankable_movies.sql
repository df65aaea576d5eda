SELECT id, name, year, genre, rating, votes
FROM described_rows
WHERE genre_is_sound AND NOT is_unranked
