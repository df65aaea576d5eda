SELECT source, timezone('UTC', fetched_at)::DATE AS fetch_date, outcome, count(*) AS requests,
       sum(if(outcome = 'ok', len(items), 0))::BIGINT AS items
FROM reply_outcomes
GROUP BY 1, 2, 3
