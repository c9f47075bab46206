WITH flagged AS (
    SELECT lot_code, EXISTS (
        SELECT 1 FROM owned
        WHERE owned.order_id = distinct_orders.order_id
          AND true_category IN ('Connectivity', 'Charging & Battery', 'Audio Quality', 'Warranty & Repair')
    ) AS faulty
    FROM distinct_orders
    WHERE lot_code IS NOT NULL
)
SELECT lot_code, count(*) AS orders, count(*) FILTER (faulty) AS faulty_orders, faulty_orders / count(*) AS fault_rate,
       (fault_rate - p) / nullif(sqrt(p * (1 - p) / count(*)), 0) AS z_score
FROM flagged, (SELECT avg(faulty::INTEGER) AS p FROM flagged)
GROUP BY lot_code, p
