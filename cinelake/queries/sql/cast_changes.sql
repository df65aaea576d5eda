SELECT movie_id, fetch_id, previous_fetch_id, person_id,
       if(list_contains(people, person_id), 'joined', 'left') AS change
FROM (
    SELECT *, unnest(list_distinct(people || previous_people)) AS person_id
    FROM (
        SELECT *, lag(fetch_id) OVER fetches AS previous_fetch_id,
               lag(people) OVER fetches AS previous_people
        FROM (
            SELECT movie_id, fetch_id,
                   list_distinct([try_cast(item ->> 'id' AS BIGINT) FOR item IN items
                                  IF json_type(item, '$.id') LIKE '%BIGINT']) AS people
            FROM reply_rows
            WHERE source = 'credit_replies' AND accepted AND items IS NOT NULL)
        WINDOW fetches AS (PARTITION BY movie_id ORDER BY fetch_id)))
WHERE list_contains(people, person_id) <> list_contains(previous_people, person_id)
