SELECT ticket_id, agent_id, created_at,
       CASE WHEN agent_id IS NULL THEN 'no_agent'
            WHEN agent_id NOT IN (SELECT agent_id FROM agents) THEN 'unknown_agent'
            WHEN EXISTS (
                SELECT 1 FROM agents
                WHERE agents.agent_id = kept.agent_id AND from_date <= created_at
                  AND to_date < created_at AND to_date::DATE = created_at::DATE
            ) THEN 'last_day'
            ELSE 'outside_assignments' END AS reason
FROM kept ANTI JOIN resolver USING (ticket_id)
