WITH days AS (
    SELECT first_day, unnest(range(first_day, first_day + INTERVAL 1 MONTH, INTERVAL 1 DAY)) AS day
    FROM (SELECT (month || '-01')::TIMESTAMP AS first_day FROM recent_months)
),
daily AS (
    SELECT team, shift, day, first_day,
           count(DISTINCT agent_id) FILTER (from_date <= day AND coalesce(day <= to_date, true)) AS covering,
           count(DISTINCT agent_id)
               FILTER (from_date < first_day + INTERVAL 1 MONTH AND coalesce(first_day <= to_date, true)) AS active
    FROM agents, days
    WHERE team IS NOT NULL
    GROUP BY ALL
),
cover AS (
    SELECT team, shift, avg(active) FILTER (day = first_day) AS avg_agents, min(covering) AS min_agents,
           count(*) FILTER (covering = 0) AS uncovered_days
    FROM daily
    GROUP BY ALL
),
counted AS (
    SELECT cover.*, count(ticket_id) AS tickets, count(*) FILTER (sla_breach) AS breaches
    FROM cover
    LEFT JOIN (FROM clean SEMI JOIN recent_months USING (month))
        ON agent_team = team AND agent_shift IS NOT DISTINCT FROM shift
    GROUP BY ALL
)
SELECT *, tickets / nullif(avg_agents, 0) / (SELECT count(*) FROM recent_months) AS per_agent_month,
       100 * breaches / nullif(tickets, 0) AS breach_pct
FROM counted
WHERE tickets > 0 OR avg_agents > 0
