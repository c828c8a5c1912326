WITH requests AS (
    SELECT job_id, rpc_method, round_no, first_block, count(*) AS calls, count(failure) AS failures,
           sum(duration_ms) FILTER (failure IS NOT NULL) AS wasted
    FROM distinct_calls GROUP BY ALL
)
SELECT job_id, rpc_method, count(*) AS request_count, sum(calls)::BIGINT AS call_count,
       count(*) FILTER (calls > 1) AS retried_requests, count(*) FILTER (failures = calls) AS unanswered_requests,
       max(calls) AS max_attempts, coalesce(sum(wasted), 0)::BIGINT AS wasted_ms
FROM requests
GROUP BY ALL
