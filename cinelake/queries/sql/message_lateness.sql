SELECT timezone('UTC', sent_at)::DATE AS sent_date,
       CASE WHEN delay = 0 THEN 'on_time'
            WHEN delay <= 60e6 THEN 'minute'
            WHEN delay <= 3600e6 THEN 'hour'
            WHEN delay <= 86400e6 THEN 'day'
            ELSE 'longer' END AS band,
       count(*) AS messages, max(delay) AS max_delay_us
FROM (
    SELECT sent_at, epoch_us(max(sent_at) OVER (ORDER BY msg_offset)) - epoch_us(sent_at) AS delay
    FROM movie_messages)
GROUP BY 1, 2
