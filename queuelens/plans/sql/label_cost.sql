SELECT prompt_version, (0.075 * prompt_tokens + 0.30 * completion_tokens) / 1e6 AS cost_usd,
       cost_usd / nullif(tickets, 0) AS usd_per_ticket, tickets_per_month,
       usd_per_ticket * tickets_per_month AS usd_per_month, usd_per_month * 88 AS rupees_per_month
FROM ledger, (SELECT count(*) / nullif(count(DISTINCT month), 0) AS tickets_per_month FROM kept)
