SELECT fetch_id, job_id, b.block_number,
       bool_or(p.block_number = b.block_number AND lower(split_part(hash_pair, ':', 1)) = lower(block_hash)) IS TRUE
           AS on_chain,
       bool_or(p.block_number = b.block_number - 1 AND lower(split_part(hash_pair, ':', 1)) = lower(parent_hash))
           IS TRUE AS parent_on_chain,
       max(p.block_number) AS saved_head, min(p.block_number) AS saved_tail
FROM raw_blocks b LEFT JOIN resume_points p USING (job_id)
GROUP BY fetch_id, job_id, b.block_number
