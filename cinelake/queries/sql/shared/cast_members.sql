SELECT movie_id, fetch_id, position,
       if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> 'id' AS BIGINT), NULL) AS person_id,
       if(json_type(item, '$.adult') = 'BOOLEAN', (item ->> 'adult') = 'true', NULL) AS adult,
       if(json_type(item, '$.gender') LIKE '%BIGINT',
          try_cast(item ->> 'gender' AS INTEGER), NULL) AS gender,
       item ->> 'known_for_department' AS known_for_department,
       item ->> 'name' AS name,
       item ->> 'original_name' AS original_name,
       if(json_type(item, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(item ->> 'popularity' AS FLOAT), NULL) AS popularity,
       item ->> 'profile_path' AS profile_path,
       if(json_type(item, '$.cast_id') LIKE '%BIGINT',
          try_cast(item ->> 'cast_id' AS INTEGER), NULL) AS cast_id,
       item ->> 'character' AS "character",
       item ->> 'credit_id' AS credit_id,
       if(json_type(item, '$.order') LIKE '%BIGINT',
          try_cast(item ->> 'order' AS INTEGER), NULL) AS "order"
FROM (
    SELECT movie_id, fetch_id, generate_subscripts(items, 1)::INTEGER AS position,
           unnest(items) AS item
    FROM (
        SELECT * FROM reply_rows
        WHERE source = 'credit_replies' AND accepted AND items IS NOT NULL
        QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY movie_id)))
WHERE json_type(item) <> 'NULL'
