SELECT prompt_version, gold_set, ticket_id, customer_message, gold_label, llm FROM predictions WHERE llm <> gold_label
