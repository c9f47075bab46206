SELECT prompt_version, gold_set, label, count(*) FILTER (gold_label = label) AS gold_rows,
       count(*) FILTER (llm = label) AS predicted, count(*) FILTER (gold_label = label AND llm = label) AS hits,
       hits / nullif(predicted, 0) AS "precision", hits / nullif(gold_rows, 0) AS recall
FROM predictions, categories
GROUP BY prompt_version, gold_set, label
