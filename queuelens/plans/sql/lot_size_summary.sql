SELECT count(*) AS lots, (SELECT count(lot_code) FROM distinct_orders) AS orders_with_lot,
       (SELECT count(*) - count(lot_code) FROM distinct_orders) AS orders_without_lot,
       min(size) AS min_orders, median(size) AS median_orders, max(size) AS max_orders
FROM (SELECT count(*) AS size FROM distinct_orders WHERE lot_code IS NOT NULL GROUP BY lot_code)
