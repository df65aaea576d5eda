SELECT *,
       regexp_matches(genre, '^[ \t\n\v\f\r]*[A-Z]') AS genre_is_sound,
       list_has_any(string_split(genre, ','), ['Adult', 'Game-Show', 'Animation']) AS is_unranked,
       list_distinct([g FOR g IN string_split(genre, ',') IF g <> '']) AS genres,
       try_cast(regexp_extract(year, '[0-9]{4}') AS INTEGER) AS first_year,
       CASE WHEN duration <= 60 THEN 'Less than 1 hour'
            WHEN duration <= 120 THEN '1-2 hours'
            WHEN duration <= 180 THEN '2-3 hours'
            ELSE 'More than 3 hours' END AS duration_class,
       list_distinct([p FOR p IN string_split(coalesce(directors_id, ''), ',')
                      IF starts_with(p, 'nm')]) AS directors,
       list_distinct([p FOR p IN string_split(replace(coalesce(stars_id, ''), ' ', ''), ',')
                      IF starts_with(p, 'nm')]) AS stars,
       votes / nullif(votes::DOUBLE + 250, 0) * rating
           + 250 / nullif(votes::DOUBLE + 250, 0) * 7.0 AS weighted_rating
FROM clean_rows
