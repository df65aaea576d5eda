SELECT *,
       item ->> 'poster_path' AS poster_path,
       if(json_type(item, '$.adult') = 'BOOLEAN', (item ->> 'adult') = 'true', NULL) AS adult,
       item ->> 'overview' AS overview,
       item ->> 'release_date' AS release_date,
       if(json_type(item, '$.genre_ids') = 'ARRAY',
          try_cast(item -> 'genre_ids' AS BIGINT[]), NULL) AS genre_ids,
       if(json_type(item, '$.id') LIKE '%BIGINT', try_cast(item ->> 'id' AS BIGINT), NULL) AS id,
       item ->> 'original_title' AS original_title,
       item ->> 'original_language' AS original_language,
       item ->> 'title' AS title,
       item ->> 'backdrop_path' AS backdrop_path,
       if(json_type(item, '$.popularity') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(item ->> 'popularity' AS DOUBLE), NULL) AS popularity,
       if(json_type(item, '$.vote_count') LIKE '%BIGINT',
          try_cast(item ->> 'vote_count' AS INTEGER), NULL) AS vote_count,
       if(json_type(item, '$.video') = 'BOOLEAN', (item ->> 'video') = 'true', NULL) AS video,
       if(json_type(item, '$.vote_average') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(item ->> 'vote_average' AS DOUBLE), NULL) AS vote_average
FROM movie_objects
