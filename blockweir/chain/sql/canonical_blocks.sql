SELECT chain_id, block_number, publish_seq, hash, parent_hash, created_at,
       count(*) OVER same AS publishes, count(DISTINCT hash) OVER same AS versions,
       max(block_number) OVER (PARTITION BY chain_id) - block_number AS confirmations,
       confirmations >= 200 AS is_final
FROM published_blocks
WINDOW same AS (PARTITION BY chain_id, block_number)
QUALIFY publish_seq = max(publish_seq) OVER same
