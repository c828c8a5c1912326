WITH versions AS (
    SELECT * REPLACE (lower(block_hash) AS block_hash) FROM raw_blocks WHERE NOT is_light
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY chain_id, lower(block_hash))
), logs AS (
    SELECT chain_id, block_hash, list(log_index ORDER BY log_index) AS indexes,
           list(address ORDER BY log_index) AS addresses
    FROM distinct_logs GROUP BY ALL
)
SELECT chain_id, block_hash, block_number, lower(parent_hash) AS parent_hash,
       coalesce(list_transform(transactions, lambda tx: lower(tx.tx_hash)), []) AS tx_hashes,
       coalesce(indexes, []) AS log_indexes, coalesce(addresses, []) AS log_addresses
FROM versions LEFT JOIN logs USING (chain_id, block_hash)
