SELECT gold_set, count(*) AS n, count(note_label) AS suggested, n - suggested AS blank,
       count(*) FILTER (note_label <> gold_label) AS wrong, suggested / n AS coverage,
       wrong / nullif(suggested, 0) AS error_rate
FROM gold LEFT JOIN matched_notes USING (agent_notes)
GROUP BY gold_set
