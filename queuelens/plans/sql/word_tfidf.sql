WITH counts AS (
    SELECT ticket_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (
        SELECT ticket_id, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM (SELECT ticket_id, regexp_extract_all(text, '[\pL\pN_]{2,}') AS words FROM training)
    )
    GROUP BY ticket_id, term
    QUALIFY df >= 2
)
SELECT ticket_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY ticket_id)) AS weight
FROM (SELECT *, (1 + ln(tf)) * (ln((SELECT 1 + count(*) FROM training) / (1 + df)) + 1) AS raw FROM counts)
