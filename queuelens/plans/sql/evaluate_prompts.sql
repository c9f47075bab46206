SELECT prompt_version, gold_set, count(*) AS n, count(*) FILTER (uncached) AS uncached,
       count(*) FILTER (llm NOT IN (SELECT label FROM categories)) AS invalid,
       count(*) FILTER (llm = gold_label) AS llm_hits, llm_hits / n AS llm_accuracy,
       count(*) FILTER (bot_tag = gold_label) AS bot_hits, bot_hits / n AS bot_accuracy
FROM predictions
GROUP BY prompt_version, gold_set
