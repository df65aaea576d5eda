SELECT fetch_id, page, generate_subscripts(items, 1)::INTEGER AS position, unnest(items) AS item
FROM reply_rows
WHERE source = 'rated_pages' AND accepted
