SELECT chain_id, block_number,
       if(block_number - lag(block_number) OVER upward > 1, 'GAP', 'BROKEN_LINK') AS kind, parent_hash,
       lag(block_number) OVER upward AS previous_number, lag(hash) OVER upward AS previous_hash,
       block_number - previous_number - 1 AS missing_blocks
FROM canonical_rows
WINDOW upward AS (PARTITION BY chain_id ORDER BY block_number)
QUALIFY missing_blocks > 0 OR parent_hash <> previous_hash
