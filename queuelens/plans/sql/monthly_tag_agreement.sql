SELECT month, channel, count(*) AS tickets, count(label) AS labelled, count(*) FILTER (category = label) AS agreeing,
       100 * agreeing / nullif(labelled, 0) AS agreement_pct
FROM kept LEFT JOIN valid_labels USING (ticket_id)
GROUP BY month, channel
