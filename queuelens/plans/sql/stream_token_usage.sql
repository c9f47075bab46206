SELECT *, (0.075 * prompt_tokens + 0.30 * completion_tokens) / 1e6 AS cost_usd
FROM (
    SELECT sent_at::DATE AS day, prompt_version, count(*) AS attempts, count(token_usage) AS billed_calls,
           coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens
    FROM calls
    GROUP BY ALL
)
