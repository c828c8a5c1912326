WITH asked AS (
    SELECT request_id, chain_id, from_block AS block_number FROM read_requests WHERE kind = 'number'
    UNION
    SELECT request_id, chain_id, unnest(block_numbers) FROM read_requests WHERE kind = 'list'
)
SELECT request_id, block_number, block_hash, count(*) AS log_count, count(DISTINCT tx_hash) AS tx_count,
       list(log_index ORDER BY log_index) AS log_indexes
FROM asked JOIN distinct_logs USING (chain_id, block_number)
GROUP BY ALL
