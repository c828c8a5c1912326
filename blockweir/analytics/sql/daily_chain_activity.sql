WITH blocks AS (
    SELECT chain_id, block_day, count(*) AS block_count, count(*) FILTER (tx_count = 0) AS empty_blocks,
           sum(tx_count)::BIGINT AS tx_count, coalesce(sum(log_count), 0)::BIGINT AS log_count,
           coalesce(sum(as_number(gas_used))::VARCHAR, '0') AS gas_used
    FROM current_blocks LEFT JOIN log_counts USING (chain_id, block_hash)
    WHERE block_day IS NOT NULL GROUP BY ALL
), transactions AS (
    SELECT chain_id, block_day, count(*) FILTER (tx.to_address IS NULL) AS creations,
           count(DISTINCT lower(tx.from_address)) AS senders
    FROM current_transactions GROUP BY ALL
)
SELECT chain_id, block_day, block_count, empty_blocks, tx_count, coalesce(creations, 0) AS contract_creations,
       coalesce(senders, 0) AS sender_count, log_count, gas_used
FROM blocks LEFT JOIN transactions USING (chain_id, block_day)
