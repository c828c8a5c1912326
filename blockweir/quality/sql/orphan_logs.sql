WITH blocks AS (
    SELECT chain_id, lower(block_hash) AS hash, block_number AS number,
           list_transform(transactions, lambda tx: lower(tx.tx_hash)) AS tx_hashes
    FROM raw_blocks WHERE NOT is_light
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY chain_id, lower(block_hash))
)
SELECT DISTINCT log_id, l.chain_id, lower(l.block_hash) AS block_hash, lower(l.tx_hash) AS tx_hash,
       CASE WHEN l.block_hash IS NULL THEN 'NO_BLOCK_HASH' WHEN hash IS NULL THEN 'UNKNOWN_BLOCK'
            WHEN as_bigint(block_number) IS DISTINCT FROM number THEN 'WRONG_NUMBER'
            WHEN l.tx_hash IS NULL THEN 'NO_TX_HASH'
            WHEN list_contains(tx_hashes, lower(l.tx_hash)) IS NOT TRUE THEN 'UNKNOWN_TRANSACTION' END AS problem
FROM raw_logs l LEFT JOIN blocks b ON b.chain_id = l.chain_id AND hash = lower(l.block_hash)
WHERE problem IS NOT NULL
