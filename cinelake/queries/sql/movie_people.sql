WITH kept AS (
    SELECT * FROM movies_raw
    WHERE starts_with(id, 'tt') AND regexp_full_match(duration, '[0-9]+ min')
      AND try_cast(split_part(duration, ' ', 1) AS INTEGER) > 0),
lists AS (
    SELECT id, 'director' AS role, string_split(directors_id, ',') AS ids,
           string_split(directors_name, ',') AS names
    FROM kept
    UNION ALL SELECT id, 'star', string_split(stars_id, ','), string_split(stars_name, ',') FROM kept)
SELECT id, role, position, trim(ids[position], ' ') AS person_id,
       trim(names[position], ' ') AS person_name
FROM (SELECT *, generate_subscripts(ids, 1)::INTEGER AS position FROM lists)
WHERE starts_with(person_id, 'nm')
