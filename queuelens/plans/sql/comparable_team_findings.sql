WITH periods AS (SELECT DISTINCT 'all' AS period, month FROM kept UNION ALL SELECT 'recent', month FROM recent_months),
spans AS (
    SELECT period, min(month) AS first_month, max(month) AS last_month, count(*) AS months FROM periods GROUP BY ALL
),
staffed AS (SELECT period, team, sum(agents) AS agent_months FROM headcount JOIN periods USING (month) GROUP BY ALL),
counted AS (
    SELECT period, team, if(period = 'all', count(*) FILTER (lens = 'assigned'), NULL) AS assigned,
           count(*) FILTER (lens = 'resolved') AS resolved, count(*) FILTER (lens = 'true_owner') AS true_owner
    FROM lenses JOIN periods USING (month)
    WHERE team <> 'Escalations & Warranty' AND (period = 'all' OR lens <> 'assigned')
    GROUP BY period, team
)
SELECT period, team, first_month, last_month, months, if(period = 'all', round_even(mean * 10, 0) / 10, mean) AS agents,
       round_even(assigned / mean / months * 10, 0) / 10 AS assigned_per_agent_month,
       round_even(resolved / mean / months * 10, 0) / 10 AS resolved_per_agent_month,
       round_even(true_owner / mean / months * 10, 0) / 10 AS true_owner_per_agent_month
FROM (
    SELECT *, agent_months / months AS mean
    FROM counted JOIN spans USING (period) LEFT JOIN staffed USING (period, team)
)
