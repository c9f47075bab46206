SELECT order_id, count(*) FILTER (refund_amount > 0) AS refund_tickets,
       count(*) FILTER (replacement_sent) AS replacement_tickets,
       count(*) FILTER (refund_amount > 0 AND replacement_sent) AS both_tickets,
       sum(refund_amount) FILTER (refund_amount > 0) AS refunded, order_value
FROM kept LEFT JOIN distinct_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, order_value
HAVING refund_tickets > 0 AND replacement_tickets > 0
