WITH starts AS (
    SELECT net_id, fork_no, min(block_number) AS start FROM devnet_blocks GROUP BY ALL
), owners AS (
    SELECT net_id, block_number, max(starts.fork_no) AS fork_no, list(DISTINCT b.fork_no) AS forks
    FROM devnet_blocks b JOIN starts USING (net_id)
    WHERE start <= block_number
    GROUP BY ALL
)
SELECT net_id, block_number, fork_no, block_hash, parent_hash, len(transactions) AS tx_count,
       len(list_filter(forks, lambda other: other <> fork_no)) AS losing_forks
FROM owners LEFT JOIN devnet_blocks USING (net_id, block_number, fork_no)
QUALIFY row_number() OVER (PARTITION BY net_id, block_number ORDER BY mined_seq DESC) = 1
