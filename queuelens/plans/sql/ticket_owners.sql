SELECT ticket_id, assigned_team, true_category, true_owner, assigned_team <> true_owner AS wrong_queue FROM owned
