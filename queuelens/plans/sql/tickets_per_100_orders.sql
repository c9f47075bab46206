SELECT month, coalesce(contacts, 0) AS tickets, coalesce(placed, 0) AS orders,
       100 * coalesce(contacts, 0) / placed AS tickets_per_100_orders
FROM (SELECT month, count(*) AS contacts FROM kept GROUP BY month)
FULL JOIN (
    SELECT strftime(ordered_at, '%Y-%m') AS month, count(*) AS placed
    FROM distinct_orders
    WHERE ordered_at IS NOT NULL
    GROUP BY month
) USING (month)
