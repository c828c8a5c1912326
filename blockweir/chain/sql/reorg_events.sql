WITH steps AS (
    SELECT *, lag(block_number) OVER (PARTITION BY job_id ORDER BY publish_seq) AS head_before,
           lag(hash) OVER (PARTITION BY job_id, block_number ORDER BY publish_seq) AS hash_before
    FROM published_blocks
)
SELECT publish_seq, job_id, block_number AS reorg_block, head_before, head_before - block_number + 1 AS depth,
       hash_before, hash AS hash_after, block_number >= head_before - reorg_threshold AS within_bounds
FROM steps LEFT JOIN ingest_jobs USING (job_id)
WHERE block_number <= head_before AND hash_before <> hash
