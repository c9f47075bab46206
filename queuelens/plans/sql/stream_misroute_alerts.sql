SELECT ticket_id, created_at, assigned_team, label, true_owner
FROM owned JOIN valid_labels USING (ticket_id)
WHERE true_owner IS NOT NULL AND assigned_team IS DISTINCT FROM true_owner
