SELECT j.job_id, count(publish_seq) AS row_count, max(octet_length(block_data)) AS max_block_bytes,
       max_block_bytes * greatest(task_limit, 1) * greatest(batch_size, 1) * 2 AS memory_bytes
FROM ingest_jobs j LEFT JOIN published_blocks p
  ON p.chain_id = j.chain_id AND block_number >= start_block AND (stop_block IS NULL OR block_number <= stop_block)
GROUP BY j.job_id, task_limit, batch_size
