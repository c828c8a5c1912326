WITH finals AS (
    SELECT job_id, p.block_number, min(later.publish_seq) AS finalized_by_seq
    FROM published_blocks p JOIN published_blocks later USING (job_id) LEFT JOIN ingest_jobs USING (job_id)
    WHERE later.publish_seq > p.publish_seq
      AND later.block_number - p.block_number >= greatest(coalesce(reorg_threshold, 200), 1)
    GROUP BY ALL
)
SELECT job_id, block_number, publish_seq, hash, parent_hash, finalized_by_seq
FROM finals JOIN published_blocks USING (job_id, block_number)
WHERE publish_seq < finalized_by_seq
QUALIFY publish_seq = max(publish_seq) OVER (PARTITION BY job_id, block_number)
