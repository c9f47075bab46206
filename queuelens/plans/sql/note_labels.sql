SELECT ticket_id, note_label, rule_order, segment_no FROM kept LEFT JOIN matched_notes USING (agent_notes)
