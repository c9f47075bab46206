WITH RECURSIVE links AS (
    SELECT one.ticket_id, other.ticket_id AS linked
    FROM kept AS one JOIN kept AS other USING (customer_id, customer_message)
    WHERE one.ticket_id <> other.ticket_id AND customer_message <> ''
    UNION
    SELECT one.ticket_id, other.ticket_id
    FROM kept AS one JOIN kept AS other USING (customer_id, sku, category)
    WHERE abs(date_diff('microsecond', one.created_at, other.created_at)) = 19800000000
),
reached AS (
    SELECT ticket_id, ticket_id AS origin FROM links
    UNION
    SELECT linked, origin FROM reached JOIN links USING (ticket_id) WHERE origin < linked
)
SELECT ticket_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY ticket_id
