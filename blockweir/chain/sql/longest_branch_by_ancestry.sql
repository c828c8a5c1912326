WITH RECURSIVE versions AS (
    SELECT chain_id, block_number, hash, max(publish_seq) AS seq, arg_max(parent_hash, publish_seq) AS parent_hash
    FROM published_blocks GROUP BY ALL
), links AS (
    SELECT v.*, p.seq AS parent
    FROM versions v LEFT JOIN versions p
      ON p.chain_id = v.chain_id AND p.block_number = v.block_number - 1 AND p.hash = v.parent_hash
), rooted AS (
    SELECT *, seq AS root, block_number AS root_number, hash AS root_hash FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.*, root, root_number, root_hash FROM links l JOIN rooted r ON l.parent = r.seq
), tips AS (
    SELECT root, seq AS tip, block_number AS tip_number, hash AS tip_hash FROM rooted
    QUALIFY row_number() OVER (PARTITION BY root ORDER BY block_number DESC, seq DESC) = 1
), main AS (
    SELECT tip AS seq FROM tips
    UNION ALL
    SELECT parent FROM main JOIN links USING (seq) WHERE parent IS NOT NULL
)
SELECT chain_id, block_number, hash, root_number, root_hash, tip_number, tip_hash,
       seq IN (SELECT seq FROM main) AS on_main_branch
FROM rooted JOIN tips USING (root)
