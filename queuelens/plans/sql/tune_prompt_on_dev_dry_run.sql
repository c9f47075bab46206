WITH labelled AS (
    SELECT ticket_id, gold_label, bot_tag, coalesce(label, answer, 'INVALID') AS llm, label IS NOT NULL AS from_cache
    FROM gold
    LEFT JOIN (FROM label_cache WHERE prompt_version = 'v4') USING (ticket_id)
    LEFT JOIN dev_answers USING (ticket_id)
    WHERE gold_set = 'dev'
),
ranked AS (
    SELECT gold_label, llm, (row_number() OVER (ORDER BY count(*) DESC, gold_label, llm))::INTEGER AS mistake_rank
    FROM labelled
    WHERE llm <> gold_label
    GROUP BY gold_label, llm
)
SELECT ticket_id, gold_label, llm, from_cache, mistake_rank,
       avg((llm = gold_label)::INTEGER) OVER () AS llm_accuracy,
       avg((bot_tag IS NOT DISTINCT FROM gold_label)::INTEGER) OVER () AS bot_accuracy
FROM labelled LEFT JOIN ranked USING (gold_label, llm)
