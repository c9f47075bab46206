SELECT ticket_id, customer_id, lag(ticket_id) OVER contacts AS previous_ticket_id,
       date_diff('microsecond', lag(created_at) OVER contacts, created_at) / 3.6e9 AS gap_hours,
       coalesce(gap_hours <= 720, false) AS is_repeat
FROM kept
WHERE customer_id IS NOT NULL
WINDOW contacts AS (PARTITION BY customer_id ORDER BY created_at, ticket_id)
