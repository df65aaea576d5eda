SELECT *, CASE WHEN status IS NULL THEN 'no_answer'
               WHEN NOT accepted THEN 'refused'
               WHEN document IS NULL THEN 'malformed'
               WHEN items IS NULL THEN 'no_list'
               WHEN len(items) = 0 THEN 'empty'
               ELSE 'ok' END AS outcome
FROM reply_rows
