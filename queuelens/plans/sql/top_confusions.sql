SELECT prompt_version, gold_set,
       (row_number() OVER (PARTITION BY prompt_version, gold_set ORDER BY count(*) DESC, gold_label, llm))::INTEGER
           AS place,
       gold_label, llm, count(*) AS mistakes
FROM predictions
WHERE llm <> gold_label
GROUP BY prompt_version, gold_set, gold_label, llm
QUALIFY place <= 8
