SELECT chain_id, block_count AS range_size, count(*) AS task_count, avg(duration_ms) AS mean_ms,
       1000 * sum(block_count) / sum(duration_ms) AS blocks_per_s,
       count(tx_count) AS covered_tasks,
       1000 * sum(tx_count) / sum(duration_ms) FILTER (tx_count IS NOT NULL) AS txs_per_s,
       1000 * sum(log_count) / sum(duration_ms) FILTER (tx_count IS NOT NULL) AS logs_per_s
FROM (SELECT DISTINCT * FROM task_timings) JOIN ingest_jobs USING (job_id)
LEFT JOIN (SELECT DISTINCT * FROM task_contents WHERE tx_count IS NOT NULL AND log_count IS NOT NULL) USING (timing_id)
WHERE task_type = 'single-task' AND duration_ms > 0
GROUP BY ALL
