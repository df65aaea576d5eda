SELECT * FROM described_rows
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY votes DESC NULLS LAST, name, year, rating, certificate, duration, genre, gross_income,
             directors_id, directors_name, stars_id, stars_name, description) = 1
