WITH answers AS (
    SELECT ticket_id, arg_min(label, rule_order) AS answer
    FROM (SELECT * FROM prepared ANTI JOIN cached USING (ticket_id))
    JOIN note_rules ON regexp_matches(lower(text), note_pattern)
    GROUP BY ticket_id
    HAVING answer IN (SELECT label FROM categories)
)
SELECT ticket_id, coalesce(cached.label, answer, 'INVALID') AS label, cached.label IS NOT NULL AS from_cache
FROM kept LEFT JOIN cached USING (ticket_id) LEFT JOIN answers USING (ticket_id)
