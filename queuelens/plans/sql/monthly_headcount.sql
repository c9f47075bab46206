SELECT team, month, coalesce(agents, 0) AS agents, avg(coalesce(agents, 0)) OVER (PARTITION BY team) AS avg_agents
FROM (SELECT DISTINCT team FROM headcount)
JOIN (SELECT DISTINCT month FROM kept) ON true
LEFT JOIN headcount USING (team, month)
