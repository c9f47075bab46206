WITH scenarios(scenario) AS (VALUES ('base'), ('order_change_frontline')),
counted AS (
    SELECT scenario,
           if(scenario <> 'base' AND true_category = 'Order Change & Cancellation', frontline_team, true_owner) AS team,
           count(*) AS owned_tickets
    FROM scenarios, owned SEMI JOIN recent_months USING (month)
    GROUP BY ALL
)
SELECT scenario, team, coalesce(owned_tickets, 0) AS tickets, agents,
       round_even(owned_tickets / agents / (SELECT count(*) FROM recent_months) * 10, 0) / 10 AS per_agent_month
FROM counted FULL JOIN (SELECT * FROM scenarios, recent_agents) USING (scenario, team)
WHERE team <> 'Escalations & Warranty'
