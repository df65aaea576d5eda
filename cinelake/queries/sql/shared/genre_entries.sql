SELECT id, name, year, unnest(string_split(genre, ',')) AS genre, gross_income
FROM described_rows
WHERE genre_is_sound
