WITH expected AS (
    SELECT chain_id, block_hash, tx_hash, count(DISTINCT log_index) AS wanted FROM placed_logs GROUP BY ALL
), served AS (
    SELECT chain_id, block_hash, tx_hash, endpoint_id, count(DISTINCT log_index) AS got FROM placed_logs GROUP BY ALL
)
SELECT endpoint_id, count(*) AS tx_count, count(*) FILTER (got < wanted) AS short_tx_count,
       sum(wanted - got)::BIGINT AS missing_logs, short_tx_count = 0 AS trusted
FROM served JOIN expected USING (chain_id, block_hash, tx_hash)
GROUP BY endpoint_id
