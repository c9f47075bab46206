WITH changes(scenario, team, change) AS (
    VALUES ('hire_logistics', 'Logistics', 2), ('hire_billing', 'Billing', 2),
           ('move_chat_to_logistics', 'Chat Frontline', -2), ('move_chat_to_logistics', 'Logistics', 2)
)
SELECT scenario, team, true_owner AS tickets, coalesce(change, 0) AS agent_change,
       agents + agent_change AS agents_after, round_even(true_owner / agents / months * 10, 0) / 10 AS load_before,
       if(agents_after > 0, round_even(true_owner / agents_after / months * 10, 0) / 10, NULL) AS load_after
FROM recent JOIN (SELECT DISTINCT scenario FROM changes) ON true LEFT JOIN changes USING (scenario, team)
WHERE agents IS NOT NULL
