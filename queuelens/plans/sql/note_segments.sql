SELECT ticket_id, coalesce(segments, []) AS segments FROM kept LEFT JOIN segmented_notes ON note = agent_notes
