WITH spans AS (
    SELECT job_id, stop_block, greatest(batch_size, 1) AS size, greatest(task_limit, 1) AS tasks,
           coalesce((SELECT max(block_number) + 1 FROM resume_points p WHERE p.job_id = j.job_id), start_block) AS origin
    FROM ingest_jobs j
), ranges AS (
    SELECT *, unnest(generate_series(origin, stop_block, size)) AS range_start FROM spans
)
SELECT job_id, range_start, least(range_start + size, stop_block + 1) AS range_end,
       (range_start - origin) // size // tasks AS round_index, (range_start - origin) // size % tasks AS task_index
FROM ranges
