WITH used AS (
    SELECT msg_offset, sent_at::DATE AS sent_date, item,
           count(*) OVER (PARTITION BY sent_at::DATE) AS that_day,
           ['adult', 'backdrop_path', 'genre_ids', 'id', 'original_language', 'original_title',
            'overview', 'popularity', 'poster_path', 'release_date', 'title', 'video',
            'vote_average', 'vote_count'] AS known_fields
    FROM message_objects WHERE item IS NOT NULL)
SELECT sent_date, field,
       CASE json_type(item, '/' || field)
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'text'
            WHEN 'ARRAY' THEN 'list' WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'number'
            WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN if(try_cast(item ->> field AS BIGINT) IS NULL, 'number', 'integer')
            ELSE 'missing' END AS json_type,
       list_contains(known_fields, field) AS known,
       count(*) AS messages, min(msg_offset) AS first_offset,
       count(*) / any_value(that_day) * 100 AS percentage
FROM (SELECT *, unnest(list_distinct(known_fields || json_keys(item))) AS field FROM used)
GROUP BY ALL
