WITH added AS (
    SELECT * REPLACE (if(source_system = 'legacy_fd', resolved_at + INTERVAL 330 MINUTE, resolved_at) AS resolved_at)
    FROM newly_exported
)
SELECT ticket_id, NULL::BIGINT AS export_id, created_at, resolved_at, month, assigned_team, transfers,
       resolution_hours, sla_breach, agent_team
FROM clean
UNION ALL
SELECT ticket_id, export_id, created_at, resolved_at, month, assigned_team, transfers,
       date_diff('second', created_at, resolved_at) / 3600,
       coalesce(date_diff('second', created_at, first_response_at) / 60 > sla_minutes, false),
       (
           SELECT team FROM agents
           WHERE agents.agent_id = added.agent_id AND created_at BETWEEN from_date AND coalesce(to_date, created_at)
           ORDER BY roster_seq
           LIMIT 1
       )
FROM added LEFT JOIN channels USING (channel)
