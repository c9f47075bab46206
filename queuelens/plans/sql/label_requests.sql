SELECT place // 10 + 1 AS request_no, list(ticket_id ORDER BY place) AS ticket_ids,
       replace(
           (SELECT prompt_text FROM prompts WHERE prompt_version = 'v3'),
           '{categories}',
           (SELECT coalesce(string_agg('- ' || label, chr(10) ORDER BY list_order), '') FROM categories)
       ) AS system_prompt,
       to_json(list({'id': ticket_id, 'text': text} ORDER BY place))::VARCHAR AS payload
FROM (SELECT *, row_number() OVER (ORDER BY ingest_seq) - 1 AS place FROM prepared ANTI JOIN cached USING (ticket_id))
GROUP BY request_no
