SELECT assigned_team, count(*) AS tickets, 100 * count(*) / (SELECT count(*) FROM kept) AS share_pct,
       count(*) FILTER (true_owner IS DISTINCT FROM assigned_team) AS misrouted,
       100 * misrouted / count(*) AS misrouted_pct,
       count(*) FILTER (agent_team <> assigned_team) AS resolved_elsewhere,
       100 * resolved_elsewhere / nullif(count(agent_team), 0) AS resolved_elsewhere_pct
FROM owned
WHERE assigned_team IS NOT NULL
GROUP BY assigned_team
