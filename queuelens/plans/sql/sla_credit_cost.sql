SELECT year(created_at) || '-Q' || quarter(created_at) AS quarter, channel, count(*) AS tickets,
       count(*) FILTER (sla_breach) AS breaches, count(*) - count(first_response_at) AS unanswered,
       breaches * 200 AS credit_cost
FROM clean SEMI JOIN channels USING (channel)
GROUP BY 1, 2
