WITH compared AS (
    SELECT label, note_label FROM kept JOIN valid_labels USING (ticket_id) LEFT JOIN matched_notes USING (agent_notes)
)
SELECT label, count(*) AS tickets, count(note_label) AS with_note_label,
       count(*) FILTER (note_label = label) AS agreeing,
       100 * agreeing / nullif(with_note_label, 0) AS agreement_pct,
       (
           SELECT note_label FROM compared AS other
           WHERE other.label = compared.label AND note_label <> other.label
           GROUP BY note_label
           ORDER BY count(*) DESC, note_label
           LIMIT 1
       ) AS top_other_label
FROM compared
GROUP BY label
