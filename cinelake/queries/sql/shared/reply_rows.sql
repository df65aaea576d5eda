SELECT *, if(json_type(document, list_path) = 'ARRAY', (document -> list_path)::JSON[], NULL) AS items
FROM (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS document
    FROM (
        SELECT *, 'playing_pages' AS source, '$.results' AS list_path, status < 400 AS accepted
        FROM playing_pages
        UNION ALL BY NAME
        SELECT *, 'rated_pages' AS source, '$.results' AS list_path, status = 200 AS accepted
        FROM rated_pages
        UNION ALL BY NAME
        SELECT *, 'credit_replies' AS source, '$.cast' AS list_path, status = 200 AS accepted
        FROM credit_replies))
