SELECT *, (SELECT min(id) FROM genre_dim d WHERE replace(d.name, ' ', '') = genre) AS genre_id
FROM (
    SELECT if(regexp_full_match(id, 'tt[0-9]{1,18}'), try_cast(id[3:] AS BIGINT), NULL) AS movie_id,
           name, first_year AS year, rating, certificate, duration, votes, gross_income,
           array_to_string([p[3:]::BIGINT::VARCHAR FOR p IN string_split(directors_id, ',')
                            IF regexp_full_match(p, 'nm[0-9]{1,18}')], ',') AS directors_id,
           unnest(string_split(genre, ',')) AS genre
    FROM described_rows)
