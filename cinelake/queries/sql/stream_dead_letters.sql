SELECT msg_offset, key, value,
       CASE WHEN coalesce(value, '') = '' THEN 'no_value'
            WHEN item IS NULL THEN 'not_an_object'
            WHEN (item ->> 'vote_count') IS NULL THEN 'no_vote_count'
            ELSE 'bad_vote_count' END AS reason
FROM feed_movies
WHERE vote_count IS NULL
