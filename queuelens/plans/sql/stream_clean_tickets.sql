SELECT ticket_id, ingest_seq, created_at, resolved_at, month, first_response_min, sla_breach, agent_team, agent_shift
FROM clean
