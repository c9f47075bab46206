SELECT dimension, value, count(*) AS tickets, count(*) FILTER (sla_breach) AS breaches,
       100 * breaches / count(*) AS breach_pct
FROM (
    SELECT 'hour' AS dimension, strftime(created_at, '%H') AS value, sla_breach FROM clean
    UNION ALL SELECT 'channel', channel, sla_breach FROM clean
    UNION ALL SELECT 'shift', agent_shift, sla_breach FROM clean
    UNION ALL SELECT 'all', 'all', sla_breach FROM clean
)
GROUP BY dimension, value
