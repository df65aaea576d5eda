SELECT genre,
       count(*) FILTER (in_feed AND in_catalog) AS in_both,
       count(*) FILTER (NOT in_catalog) AS feed_only,
       count(*) FILTER (NOT in_feed) AS catalog_only,
       count(*) FILTER (in_feed AND in_catalog) / count(*) AS agreement
FROM (
    SELECT g.genre,
           coalesce(list_has_any(f.genre_ids, g.ids), false) AS in_feed,
           coalesce(list_contains(c.genres, g.genre), false) AS in_catalog
    FROM catalog_feed_match m
    JOIN distinct_rows c ON c.id = m.catalog_id
    JOIN (
        SELECT id, genre_ids FROM feed_movies
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, msg_offset DESC) = 1
    ) f ON f.id = m.movie_id
    JOIN (
        SELECT replace(name, ' ', '') AS genre, list(id) AS ids
        FROM genre_dim WHERE name IS NOT NULL GROUP BY 1
    ) g ON list_has_any(f.genre_ids, g.ids) OR list_contains(c.genres, g.genre))
GROUP BY genre
