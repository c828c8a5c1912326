SELECT job_id, chain_id, saved_head, coalesce(saved_head + 1, start_block) AS next_block, latest_block,
       if(stop_block < latest_block, stop_block, latest_block) AS end_block,
       CASE WHEN start_block > saved_head THEN 'BAD_RESUME' WHEN latest_block IS NULL THEN 'NO_HEAD'
            WHEN next_block <= end_block THEN 'DOWNLOAD'
            WHEN stop_block IS NULL OR stop_block > latest_block THEN 'WAIT' ELSE 'DONE' END AS action,
       if(action = 'DOWNLOAD',
          least(end_block - next_block + 1, greatest(batch_size, 1)::BIGINT * greatest(task_limit, 1)), 0)
           AS round_blocks
FROM ingest_jobs
LEFT JOIN (SELECT job_id, max(block_number) AS saved_head FROM resume_points GROUP BY ALL) USING (job_id)
LEFT JOIN (SELECT chain_id, max(block_number) AS latest_block FROM raw_blocks GROUP BY ALL) USING (chain_id)
