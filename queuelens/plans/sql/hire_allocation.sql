WITH teams AS (
    SELECT * FROM recent UNPIVOT (tickets FOR lens IN (resolved, true_owner)) WHERE agents IS NOT NULL
),
first_hire AS (
    SELECT lens, 1 AS hire_no, team, tickets, agents, months
    FROM teams
    QUALIFY row_number() OVER (PARTITION BY lens ORDER BY tickets / agents / months DESC, team) = 1
),
second_hire AS (
    SELECT lens, 2, team, tickets, agents + coalesce(hire_no, 0) AS staff, months
    FROM teams LEFT JOIN (SELECT lens, team, hire_no FROM first_hire) USING (lens, team)
    QUALIFY row_number() OVER (PARTITION BY lens ORDER BY tickets / staff / months DESC, team) = 1
)
SELECT lens, hire_no, team, tickets / agents / months AS load_before, tickets / (agents + 1) / months AS load_after
FROM (SELECT * FROM first_hire UNION ALL SELECT * FROM second_hire)
