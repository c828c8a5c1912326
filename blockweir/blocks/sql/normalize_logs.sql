SELECT DISTINCT log_id, chain_id, lower(address) AS address,
       list_transform(topics, lambda topic: lower(topic)) AS topics, lower(log_data) AS log_data,
       lower(block_hash) AS block_hash, as_bigint(block_number) AS block_number, lower(tx_hash) AS tx_hash,
       as_bigint(transaction_index) AS transaction_index, as_bigint(log_index) AS log_index,
       as_bigint(transaction_log_index) AS transaction_log_index, log_type, removed
FROM raw_logs
WHERE block_hash IS NOT NULL
