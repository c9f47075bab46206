SELECT assigned_team, transfers > 0 AS transferred, count(*) AS tickets, avg(resolution_hours) AS mean_resolution_hours,
       count(csat) AS responses, avg(csat) AS mean_csat
FROM timed
GROUP BY ALL
