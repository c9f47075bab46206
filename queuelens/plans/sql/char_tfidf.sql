WITH pieces AS (
    SELECT ticket_id, ' ' || unnest(regexp_extract_all(text, '[^\t-\r\x85\pZ]+')) || ' ' AS piece FROM training
),
counts AS (
    SELECT ticket_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (
        SELECT ticket_id, unnest([substring(piece, i, n) FOR i IN range(1, length(piece) - n + 2)]) AS term
        FROM pieces, range(3, 6) AS lengths(n)
    )
    GROUP BY ticket_id, term
    QUALIFY df >= 3
)
SELECT ticket_id, term, tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY ticket_id)) AS weight
FROM (SELECT *, (1 + ln(tf)) * (ln((SELECT 1 + count(*) FROM training) / (1 + df)) + 1) AS raw FROM counts)
