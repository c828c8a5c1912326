WITH blocks AS (
    SELECT chain_id, block_number, tx_count, log_count
    FROM current_blocks LEFT JOIN log_counts USING (chain_id, block_hash)
)
SELECT request_id, count(block_number) AS block_count, min(block_number) AS first_block,
       max(block_number) AS last_block, coalesce(sum(tx_count), 0)::BIGINT AS total_txs,
       coalesce(sum(log_count), 0)::BIGINT AS total_logs
FROM read_requests r LEFT JOIN blocks b ON b.chain_id = r.chain_id AND block_number BETWEEN from_block AND to_block
WHERE kind = 'range'
GROUP BY ALL
