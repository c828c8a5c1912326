WITH kept AS (
    SELECT job_id, block_number, block_hash FROM job_blocks JOIN ingest_jobs USING (job_id)
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY block_number DESC) <= greatest(reorg_threshold, 1)
)
SELECT k.job_id, k.block_number, concat(k.block_hash, ':', below.block_hash) AS hash_pair
FROM kept k LEFT JOIN kept below ON below.job_id = k.job_id AND below.block_number = k.block_number - 1
