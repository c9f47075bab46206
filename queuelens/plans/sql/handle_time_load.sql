SELECT agent_team AS team, count(*) AS tickets, count(handle_hours) AS timed, sum(handle_hours) AS total_hours,
       avg(handle_hours) AS mean_hours, median(handle_hours) AS median_hours,
       total_hours / (SELECT sum(agents) FROM headcount WHERE headcount.team = agent_team) AS hours_per_agent_month
FROM clean
WHERE agent_team IS NOT NULL
GROUP BY agent_team
