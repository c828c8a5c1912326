WITH saved AS (
    SELECT job_id, block_number, string_split(hash_pair, ':')[1] AS block_hash,
           string_split(hash_pair, ':')[2] AS parent_hash
    FROM resume_points
), published AS (
    SELECT job_id, block_number, arg_max(hash, publish_seq) AS hash FROM published_blocks GROUP BY ALL
)
SELECT s.*,
       CASE WHEN s.parent_hash IS NULL THEN 'MALFORMED'
            WHEN s.block_number > min(s.block_number) OVER job AND below.block_hash IS DISTINCT FROM s.parent_hash
                THEN 'BROKEN_LINK'
            WHEN p.hash IS NULL THEN 'UNPUBLISHED' WHEN p.hash <> s.block_hash THEN 'STALE' ELSE 'OK' END AS status,
       (SELECT max(block_number) FROM published WHERE published.job_id = s.job_id) - max(s.block_number) OVER job
           AS blocks_behind
FROM saved s
LEFT JOIN saved below ON below.job_id = s.job_id AND below.block_number = s.block_number - 1
LEFT JOIN published p ON p.job_id = s.job_id AND p.block_number = s.block_number
WINDOW job AS (PARTITION BY s.job_id)
