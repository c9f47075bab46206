SELECT date_trunc('hour', created_at) AS hour_start, channel, count(*) AS tickets,
       count(*) FILTER (sla_breach) AS breaches, count(*) - count(first_response_at) AS unanswered
FROM clean
GROUP BY ALL
