WITH cells AS (
    SELECT dimension, month, value, count(*) AS tickets
    FROM owned UNPIVOT (value FOR dimension IN (category, true_category, assigned_team, agent_team, true_owner))
    GROUP BY ALL
)
SELECT dimension, month, value, coalesce(tickets, 0) AS tickets
FROM (SELECT DISTINCT dimension, month FROM cells)
JOIN (SELECT DISTINCT dimension, value FROM cells) USING (dimension)
LEFT JOIN cells USING (dimension, month, value)
