SELECT request_id, count(*) AS attempts, count(*) - count(reply_text) AS no_reply,
       count(reply_text) FILTER (NOT usable) AS bad_replies, bool_or(usable) AS succeeded, sum(spent)::BIGINT AS tokens,
       sum(if(usable, 0, spent))::BIGINT AS wasted_tokens, sum(if(usable, 0, 15 * attempt))::BIGINT AS backoff_seconds
FROM (SELECT *, coalesce(token_usage.prompt_tokens, 0) + coalesce(token_usage.completion_tokens, 0) AS spent FROM calls)
GROUP BY request_id
