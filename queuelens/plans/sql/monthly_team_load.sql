SELECT month, team, coalesce(headcount.agents, 0) AS agents, count(*) FILTER (lens = 'assigned') AS assigned,
       count(*) FILTER (lens = 'resolved') AS resolved, count(*) FILTER (lens = 'true_owner') AS true_owner,
       assigned / headcount.agents AS assigned_per_agent, resolved / headcount.agents AS resolved_per_agent,
       true_owner / headcount.agents AS true_owner_per_agent
FROM lenses LEFT JOIN headcount USING (month, team)
WHERE team IS NOT NULL
GROUP BY month, team, headcount.agents
