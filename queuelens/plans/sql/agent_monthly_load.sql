SELECT month, agent_team AS team, agent_id, count(*) AS tickets,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY month, agent_team) AS team_share_pct,
       (rank() OVER (PARTITION BY month, agent_team ORDER BY count(*) DESC))::INTEGER AS team_rank
FROM clean
WHERE agent_team IS NOT NULL
GROUP BY month, agent_team, agent_id
