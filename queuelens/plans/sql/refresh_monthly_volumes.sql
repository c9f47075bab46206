SELECT month, assigned_team, count(*) FILTER (NOT is_new) AS tickets_before,
       count(*) FILTER (is_new) AS tickets_added, count(*) AS tickets
FROM (
    SELECT month, assigned_team, false AS is_new FROM kept
    UNION ALL SELECT month, assigned_team, true FROM newly_exported
)
WHERE assigned_team IS NOT NULL
GROUP BY ALL
