WITH RECURSIVE stale AS (
    SELECT chain_id, block_number, lower(r.block_hash) AS block_hash,
           arg_max(lower(r.parent_hash), r.fetch_id) AS parent_hash
    FROM raw_blocks r JOIN current_blocks c USING (chain_id, block_number)
    WHERE lower(r.block_hash) <> c.block_hash
    GROUP BY ALL
), walk AS (
    SELECT chain_id, block_number, block_hash, block_number AS fork_number, parent_hash AS ancestor_hash FROM stale
    UNION ALL
    SELECT w.chain_id, w.block_number, w.block_hash, s.block_number, s.parent_hash
    FROM walk w JOIN stale s
      ON s.chain_id = w.chain_id AND s.block_number = w.fork_number - 1 AND s.block_hash = w.ancestor_hash
)
SELECT w.*, w.block_number - fork_number + 1 AS depth, coalesce(c.block_hash = ancestor_hash, false) AS rejoins
FROM walk w LEFT JOIN current_blocks c ON c.chain_id = w.chain_id AND c.block_number = fork_number - 1
QUALIFY fork_number = min(fork_number) OVER (PARTITION BY w.chain_id, w.block_number, w.block_hash)
