WITH scores AS (
    SELECT labeller, gold_set, count(*) AS n, count(*) FILTER (guess = gold_label) AS hits, hits / n AS accuracy,
           accuracy + 1.96 ^ 2 / (2 * n) AS centre,
           1.96 * sqrt(accuracy * (1 - accuracy) / n + 1.96 ^ 2 / (4 * n * n)) AS margin
    FROM (
        SELECT prompt_version AS labeller, gold_set, gold_label, llm AS guess FROM predictions
        UNION ALL SELECT 'bot', gold_set, gold_label, bot_tag FROM gold
    )
    GROUP BY labeller, gold_set
)
SELECT * EXCLUDE (centre, margin), if(hits = 0, 0, (centre - margin) / (1 + 1.96 ^ 2 / n)) AS low,
       if(hits = n, 1, (centre + margin) / (1 + 1.96 ^ 2 / n)) AS high
FROM scores
