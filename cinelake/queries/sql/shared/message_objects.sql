SELECT msg_offset, timezone('UTC', sent_at) AS sent_at, decode(key) AS key, decode(value) AS value,
       CASE WHEN json_type(try_cast(decode(value) AS JSON)) = 'OBJECT'
            THEN try_cast(decode(value) AS JSON) END AS item
FROM movie_messages
