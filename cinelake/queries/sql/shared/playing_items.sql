SELECT fetch_id, generate_subscripts(items, 1)::INTEGER AS position,
       coalesce(document ->> 'id', '') AS key, unnest(items) AS item
FROM reply_rows
WHERE source = 'playing_pages' AND accepted
