WITH wanted AS (
    SELECT job_id, chain_id, unnest(generate_series(start_block, stop_block)) AS block_number FROM ingest_jobs
), missing AS (
    SELECT *, block_number - row_number() OVER (PARTITION BY job_id ORDER BY block_number) AS run
    FROM wanted ANTI JOIN published_blocks USING (chain_id, block_number)
)
SELECT missing.job_id, min(block_number) AS first_block, max(block_number) AS last_block, count(*) AS missing_blocks,
       count(fetch_id) AS fetched_blocks, count(*) - count(fetch_id) AS to_fetch
FROM missing LEFT JOIN current_blocks USING (chain_id, block_number)
GROUP BY missing.job_id, run
