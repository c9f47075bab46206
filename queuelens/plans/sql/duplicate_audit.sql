SELECT 'same_id' AS rule, copy.ingest_seq, copy.ticket_id, min(other.ingest_seq) AS match_seq
FROM tickets AS copy JOIN tickets AS other USING (ticket_id)
WHERE other.ingest_seq < copy.ingest_seq
GROUP BY ALL
UNION ALL
SELECT 'same_message', copy.ingest_seq, copy.ticket_id, min(other.ingest_seq)
FROM tickets AS copy JOIN tickets AS other USING (customer_id, customer_message)
WHERE other.ingest_seq < copy.ingest_seq AND customer_message <> ''
GROUP BY ALL
UNION ALL
SELECT 'shifted_copy', copy.ingest_seq, copy.ticket_id, min(other.ingest_seq)
FROM tickets AS copy JOIN tickets AS other USING (customer_id, sku, category)
WHERE other.created_at + INTERVAL 330 MINUTE = copy.created_at
GROUP BY ALL
