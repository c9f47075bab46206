SELECT time_bucket(INTERVAL 14 DAY, created_at::DATE, DATE '2025-01-01') AS window_start,
       count(*) FILTER (assigned_team = 'Billing') AS queue_tickets,
       count(*) FILTER (assigned_team IS DISTINCT FROM 'Billing') AS other_tickets,
       avg(transfers) FILTER (assigned_team = 'Billing') AS queue_rate,
       avg(transfers) FILTER (assigned_team IS DISTINCT FROM 'Billing') AS other_rate
FROM kept
WHERE transfers IS NOT NULL
GROUP BY ALL
