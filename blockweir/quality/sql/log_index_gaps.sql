SELECT chain_id, block_hash,
       lag(log_index, 1, -1) OVER (PARTITION BY chain_id, block_hash ORDER BY log_index) + 1 AS first_missing,
       log_index - 1 AS last_missing, log_index - first_missing AS missing_logs
FROM distinct_logs
QUALIFY missing_logs > 0
