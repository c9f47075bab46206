SELECT source_system, count(*) AS refunds, count(order_value) AS matched,
       avg(refund_amount / order_value) AS mean_ratio, median(refund_amount / order_value) AS median_ratio
FROM kept LEFT JOIN (SELECT * FROM distinct_orders WHERE order_value > 0) USING (order_id)
WHERE refund_amount > 0
GROUP BY source_system
