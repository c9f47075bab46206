SELECT ticket_id, (row_number() OVER (ORDER BY md5('42:' || ticket_id), ticket_id))::INTEGER AS sample_rank,
       customer_message
FROM kept ANTI JOIN (SELECT ticket_id FROM gold) USING (ticket_id)
QUALIFY sample_rank <= 600
