WITH versions AS (
    SELECT chain_id, block_number, job_id, block_partition, hash, parent_hash, false AS appended, publish_seq
    FROM published_blocks
    UNION ALL
    SELECT chain_id, block_number, c.job_id, block_number // 100000, block_hash, c.parent_hash, true,
           (SELECT greatest(max(publish_seq), 0) FROM published_blocks)
               + row_number() OVER (ORDER BY chain_id, block_number)
    FROM current_blocks c LEFT JOIN canonical_rows USING (chain_id, block_number)
    WHERE lower(hash) IS DISTINCT FROM block_hash
)
SELECT chain_id, block_number,
       row_number() OVER (PARTITION BY chain_id, block_number ORDER BY publish_seq) AS version_no,
       * EXCLUDE (chain_id, block_number)
FROM versions
