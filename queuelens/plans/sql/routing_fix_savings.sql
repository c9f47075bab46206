SELECT assigned_team, count(*) FILTER (assigned_team <> true_owner) AS misrouted,
       avg(transfers) FILTER (assigned_team <> true_owner) AS misrouted_rate,
       avg(transfers) FILTER (assigned_team = true_owner) AS own_rate,
       misrouted * (coalesce(misrouted_rate, 0) - own_rate) AS avoidable_transfers,
       avoidable_transfers * 305 AS avoidable_cost
FROM owned
WHERE assigned_team IS NOT NULL AND true_owner IS NOT NULL AND transfers IS NOT NULL
GROUP BY assigned_team
