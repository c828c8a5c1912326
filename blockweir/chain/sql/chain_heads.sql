WITH published AS (
    SELECT chain_id, min(block_number) AS tail_block, max(block_number) AS head_block,
           first(hash ORDER BY block_number DESC, publish_seq DESC) AS head_hash,
           count(DISTINCT block_number) AS numbers, count(DISTINCT block_partition) AS partitions
    FROM published_blocks GROUP BY ALL
), fetched AS (
    SELECT chain_id, max(block_number) AS latest_fetched FROM raw_blocks GROUP BY ALL
)
SELECT chain_id,
       CASE chain_id WHEN 1 THEN 'ethereum' WHEN 10 THEN 'optimism' WHEN 56 THEN 'bsc' WHEN 137 THEN 'polygon'
                     WHEN 250 THEN 'fantom' WHEN 42161 THEN 'arbitrum' WHEN 43114 THEN 'avalanche'
                     ELSE 'evm-unknown' END AS chain_name,
       tail_block, head_block, head_hash, coalesce(numbers, 0) AS published_numbers,
       coalesce(partitions, 0) AS partition_count, latest_fetched,
       CASE WHEN latest_fetched < head_block THEN 0 ELSE latest_fetched - head_block END AS blocks_behind
FROM published FULL JOIN fetched USING (chain_id)
