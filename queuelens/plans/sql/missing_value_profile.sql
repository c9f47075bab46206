SELECT source_system, strftime(created_at, '%Y-%m') AS month, count(*) AS raw_rows,
       count(*) - count(first_response_at) AS no_first_response, count(*) - count(resolved_at) AS no_resolution,
       count(*) - count(agent_id) AS no_agent, count(*) - count(transfers) AS no_transfers,
       count(*) - count(csat) AS no_csat,
       count(*) FILTER (regexp_full_match(coalesce(customer_message, ''), '[\t-\r\x85\pZ]*')) AS no_message,
       count(*) FILTER (regexp_full_match(coalesce(agent_notes, ''), '[\t-\r\x85\pZ]*')) AS no_notes
FROM tickets
GROUP BY ALL
