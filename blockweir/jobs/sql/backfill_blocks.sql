WITH checked AS (
    SELECT b.*, block_number <> lag(block_number) OVER upward + 1 OR parent_hash <> lag(block_hash) OVER upward AS broken
    FROM job_blocks b JOIN ingest_jobs USING (job_id)
    WHERE block_number BETWEEN start_block AND stop_block
    WINDOW upward AS (PARTITION BY job_id ORDER BY block_number)
)
SELECT job_id, block_number, chain_id, block_number // 100000 AS block_partition, block_hash AS hash, parent_hash,
       coalesce(len(transactions), 0) AS tx_count, coalesce(log_count, 0) AS log_count
FROM checked LEFT JOIN log_counts USING (chain_id, block_hash)
QUALIFY bool_or(broken) OVER (PARTITION BY job_id ORDER BY block_number) IS NOT TRUE
