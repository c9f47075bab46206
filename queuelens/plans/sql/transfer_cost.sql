SELECT * FROM queue_transfers
