WITH counted AS (
    SELECT product_name, count(*) FILTER (is_ticket) AS tickets, count(*) FILTER (NOT is_ticket) AS orders
    FROM (SELECT sku, true AS is_ticket FROM kept UNION ALL SELECT sku, false FROM distinct_orders)
    LEFT JOIN products USING (sku)
    GROUP BY product_name
)
SELECT *, 100 * tickets / nullif(sum(tickets) OVER (), 0) AS ticket_pct,
       100 * orders / nullif(sum(orders) OVER (), 0) AS order_pct,
       100 * tickets / nullif(orders, 0) AS tickets_per_100_orders
FROM counted
