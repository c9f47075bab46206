SELECT ticket_id, text, was_cut FROM prepared
