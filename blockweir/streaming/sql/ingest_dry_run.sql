WITH rows AS (
    SELECT *, block_number = lag(block_number) OVER upward + 1 AND lower(parent_hash) = lag(lower(block_hash)) OVER upward
               AS linked
    FROM raw_blocks
    WINDOW upward AS (PARTITION BY job_id, round_no ORDER BY block_number)
)
SELECT job_id, round_no, bool_or(is_light) AS is_light, count(*) AS block_count, min(block_number) AS first_block,
       max(block_number) AS last_block, last(lower(block_hash) ORDER BY block_number, fetch_id) AS last_hash,
       coalesce(sum(len(transactions)), 0)::BIGINT AS tx_count,
       list_sort(list(DISTINCT block_number // 100000)) AS partitions, bool_and(linked) IS NOT FALSE AS continuous
FROM rows
GROUP BY job_id, round_no
