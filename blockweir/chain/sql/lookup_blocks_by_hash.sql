WITH found AS (
    SELECT chain_id, lower(hash) AS block_hash, count(*) OVER same AS copies, publish_seq, block_number,
           lower(parent_hash) AS parent_hash, octet_length(block_data) AS payload_bytes
    FROM published_blocks
    WINDOW same AS (PARTITION BY chain_id, lower(hash))
    QUALIFY publish_seq = max(publish_seq) OVER same
)
SELECT chain_id, block_hash,
       CASE WHEN copies IS NULL THEN 'NOT_FOUND'
            WHEN lower(c.hash) = block_hash THEN 'CANONICAL'
            ELSE 'REPLACED' END AS status,
       coalesce(copies, 0) AS copies, f.publish_seq, block_number, f.parent_hash, payload_bytes,
       lower(c.hash) AS canonical_hash
FROM (SELECT DISTINCT chain_id, lower(block_hash) AS block_hash FROM known_counts)
LEFT JOIN found f USING (chain_id, block_hash)
LEFT JOIN canonical_rows c USING (chain_id, block_number)
