WITH stale AS (
    SELECT DISTINCT chain_id, block_number AS stale_number, f.block_hash AS stale_hash, lower(tx.tx_hash) AS tx_hash
    FROM fetched_transactions f JOIN current_blocks c USING (chain_id, block_number)
    WHERE NOT f.is_light AND f.block_hash <> c.block_hash AND tx.tx_hash IS NOT NULL
), mined AS (
    SELECT chain_id, lower(tx.tx_hash) AS tx_hash, min(block_number) AS new_number,
           arg_min(block_hash, block_number) AS new_hash
    FROM current_transactions GROUP BY ALL
)
SELECT stale.*, new_number, new_hash,
       CASE WHEN new_number IS NULL THEN 'DROPPED' WHEN new_number = stale_number THEN 'SAME_NUMBER' ELSE 'MOVED' END
           AS fate
FROM stale LEFT JOIN mined USING (chain_id, tx_hash)
