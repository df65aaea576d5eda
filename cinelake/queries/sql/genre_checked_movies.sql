SELECT id, name, year, genre FROM described_rows WHERE genre_is_sound
