WITH RECURSIVE rounds AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY round_no) AS place
    FROM (
        SELECT job_id, round_no, greatest(batch_size, 1) AS batch_size, greatest(task_limit, 1) AS task_limit,
               count(*) AS size, sum(coalesce(len(transactions), 0)) AS txs, max(block_number) AS top
        FROM raw_blocks JOIN ingest_jobs USING (job_id)
        GROUP BY ALL)
), packed AS (
    SELECT job_id, place, 0::BIGINT AS release_no, size AS filled FROM rounds WHERE place = 1
    UNION ALL
    SELECT r.job_id, r.place,
           release_no + (filled + size > batch_size::BIGINT * task_limit)::INT,
           if(filled + size > batch_size::BIGINT * task_limit, size, filled + size)
    FROM packed p JOIN rounds r ON r.job_id = p.job_id AND r.place = p.place + 1
)
SELECT job_id, release_no, min(round_no) AS first_round, max(round_no) AS last_round,
       sum(size)::BIGINT AS block_count, sum(txs)::BIGINT AS tx_count, arg_max(top, round_no) AS last_block,
       batch_size, task_limit
FROM rounds JOIN packed USING (job_id, place)
GROUP BY ALL
