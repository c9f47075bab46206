SELECT 'v3' AS prompt_version, gold_set, count(*) AS n, 0::BIGINT AS uncached,
       count(*) FILTER (llm NOT IN (SELECT label FROM categories)) AS invalid,
       count(*) FILTER (llm = gold_label) AS llm_hits, llm_hits / n AS llm_accuracy,
       count(*) FILTER (bot_tag = gold_label) AS bot_hits, bot_hits / n AS bot_accuracy
FROM (
    SELECT *, coalesce(label, answer, 'INVALID') AS llm
    FROM gold LEFT JOIN cached USING (ticket_id) LEFT JOIN dev_answers USING (ticket_id)
    WHERE gold_set = 'dev'
)
GROUP BY gold_set
