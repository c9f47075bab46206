WITH queue AS (
    SELECT label = 'Billing & Payments' AS is_correct,
           list_distinct(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS words
    FROM kept JOIN prepared USING (ticket_id) JOIN valid_labels USING (ticket_id)
    WHERE assigned_team = 'Billing'
)
SELECT word, count(*) FILTER (NOT is_correct) AS misrouted, count(*) FILTER (is_correct) AS correct,
       ((misrouted + 1) / (SELECT count(*) + 2 FROM queue WHERE NOT is_correct))
           / ((correct + 1) / (SELECT count(*) + 2 FROM queue WHERE is_correct)) AS lift
FROM (SELECT is_correct, unnest(words) AS word FROM queue)
GROUP BY word
HAVING count(*) >= 2
