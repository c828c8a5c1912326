SELECT * REPLACE (amount::VARCHAR AS amount) FROM current_transfers
