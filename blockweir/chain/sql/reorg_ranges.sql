WITH rewritten AS (
    SELECT chain_id, block_number, count(DISTINCT hash) AS versions,
           block_number - row_number() OVER (PARTITION BY chain_id ORDER BY block_number) AS run
    FROM published_blocks GROUP BY chain_id, block_number HAVING versions > 1
)
SELECT chain_id, min(block_number) AS first_block, max(block_number) AS last_block, count(*) AS depth,
       max(versions) AS max_versions, sum(versions - 1)::BIGINT AS orphaned_blocks
FROM rewritten
GROUP BY chain_id, run
