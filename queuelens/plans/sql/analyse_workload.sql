WITH shares AS (
    SELECT count(*) AS tickets, count(DISTINCT month) AS months, count(*) FILTER (in_queue) AS queue_tickets,
           100 * avg(in_queue::INTEGER) AS queue_share_pct,
           100 * avg((true_category IS DISTINCT FROM 'Billing & Payments')::INTEGER) FILTER (in_queue)
               AS queue_misrouted_pct,
           100 * avg((agent_team = 'Logistics')::INTEGER) FILTER (in_queue) AS queue_resolved_by_logistics_pct,
           100 * avg(coalesce(category = true_category, false)::INTEGER) AS tag_agreement_pct,
           900000 / 4 AS hire_cost_per_quarter
    FROM (SELECT *, assigned_team IS NOT DISTINCT FROM 'Billing' AS in_queue FROM owned)
)
SELECT *
FROM (SELECT COLUMNS(*)::DOUBLE FROM shares, (SELECT * EXCLUDE (queue_tickets, months) FROM queue_transfers))
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
