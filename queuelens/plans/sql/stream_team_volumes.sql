SELECT month, team, count(*) FILTER (lens = 'assigned') AS assigned, count(*) FILTER (lens = 'resolved') AS resolved
FROM lenses
WHERE lens <> 'true_owner' AND team IS NOT NULL
GROUP BY ALL
