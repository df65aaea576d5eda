-- Read movie_objects from rated_items.
SELECT fetch_id, position, l.id AS movie_id, timezone('UTC', fetched_at) AS fetched_at,
       l.vote_count AS listed_votes, sent_at AS reported_at, r.vote_count AS reported_votes,
       l.vote_count::BIGINT - r.vote_count AS vote_gap
FROM feed_movies l
JOIN rated_pages p USING (fetch_id)
LEFT JOIN (
    SELECT msg_offset, sent_at, try_cast(item ->> 'id' AS BIGINT) AS id,
           try_cast(item ->> 'vote_count' AS INTEGER) AS vote_count
    FROM message_objects
    WHERE json_type(item, '$.id') LIKE '%BIGINT' AND json_type(item, '$.vote_count') LIKE '%BIGINT'
) r ON r.id = l.id AND r.vote_count IS NOT NULL AND sent_at <= timezone('UTC', p.fetched_at)
WHERE l.id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fetch_id, position ORDER BY sent_at DESC, msg_offset DESC) = 1
