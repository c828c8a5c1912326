SELECT t.chain_id, t.block_number, tx_position, lower(tx.tx_hash) AS tx_hash, count(log_id) AS log_count,
       count(DISTINCT address) AS contract_count, min(log_index) AS first_log_index, max(log_index) AS last_log_index
FROM current_transactions t LEFT JOIN distinct_logs l
  ON l.chain_id = t.chain_id AND l.block_hash = t.block_hash AND l.tx_hash = lower(tx.tx_hash)
GROUP BY ALL
