WITH counts AS (
    SELECT chain_id, block_day, address, count(*) AS log_count, count(DISTINCT tx_hash) AS tx_count
    FROM current_blocks JOIN distinct_logs USING (chain_id, block_hash)
    WHERE block_day IS NOT NULL AND removed IS NOT TRUE GROUP BY ALL
)
SELECT chain_id, block_day, (row_number() OVER (same_day ORDER BY log_count DESC, address))::INT AS place,
       address, log_count, tx_count, log_count / sum(log_count) OVER same_day AS log_share
FROM counts
WINDOW same_day AS (PARTITION BY chain_id, block_day)
QUALIFY place <= 10
