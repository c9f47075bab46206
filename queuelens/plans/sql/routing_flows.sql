SELECT assigned_team, agent_team, count(*) AS tickets, count(transfers) AS known_tickets,
       sum(transfers)::BIGINT AS transfers, avg(transfers) AS transfers_per_ticket,
       (sum(transfers) * 305)::BIGINT AS transfer_cost
FROM clean
GROUP BY ALL
