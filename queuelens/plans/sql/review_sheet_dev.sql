SELECT ticket_id, channel, category AS bot_tag, customer_message, agent_notes,
       note_label AS suggested_from_note, note_label AS gold_label
FROM kept LEFT JOIN matched_notes USING (agent_notes)
ORDER BY md5('42:' || ticket_id), ticket_id
LIMIT 100
