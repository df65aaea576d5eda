SELECT min(msg_offset) AS msg_offset, sent_at::DATE AS sent_date, sent_at, key, value,
       count(*) AS copies
FROM (SELECT *, sent_at::DATE = max(sent_at::DATE) OVER () AS is_open FROM message_objects)
GROUP BY sent_at, key, value, if(is_open, msg_offset, NULL)
