WITH routes AS (
    SELECT category, channel, assigned_team, count(*) AS routed
    FROM kept
    WHERE category IS NOT NULL AND assigned_team IS NOT NULL
    GROUP BY ALL
)
SELECT category, channel, sum(routed)::BIGINT AS tickets, count(*) AS teams,
       first(assigned_team ORDER BY routed DESC, assigned_team) AS main_team,
       (sum(routed) - max(routed))::BIGINT AS exceptions, tag_teams
FROM routes JOIN (SELECT category, count(DISTINCT assigned_team) AS tag_teams FROM routes GROUP BY ALL) USING (category)
GROUP BY ALL
