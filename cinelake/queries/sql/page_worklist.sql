SELECT source, page, count(*) AS requests, count(*) FILTER (was_used) AS used_requests,
       max(timezone('UTC', fetched_at)) FILTER (was_used) AS last_used_at,
       arg_max(outcome, fetch_id) AS last_outcome,
       NOT arg_max(was_used, fetch_id) AS fetch_again
FROM (SELECT *, outcome IN ('ok', 'empty') AS was_used FROM reply_outcomes)
WHERE source <> 'credit_replies'
GROUP BY source, page
