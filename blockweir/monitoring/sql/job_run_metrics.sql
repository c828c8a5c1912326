SELECT job_id, start_block, stop_block AS target_block, count(DISTINCT round_no) AS rounds,
       coalesce(sum(block_count) FILTER (task_type = 'single-task'), 0)::BIGINT AS blocks_downloaded,
       coalesce(sum(block_count) FILTER (task_type = 'publish'), 0)::BIGINT AS blocks_published,
       arg_max(last_block, timing_id) FILTER (task_type = 'group-task') AS last_downloaded_block,
       arg_max(last_block, timing_id) FILTER (task_type = 'publish') AS last_published_block,
       arg_max(chain_latest, timing_id) FILTER (chain_latest IS NOT NULL) AS chain_latest_block
FROM ingest_jobs LEFT JOIN (SELECT DISTINCT * FROM task_timings) USING (job_id)
GROUP BY ALL
