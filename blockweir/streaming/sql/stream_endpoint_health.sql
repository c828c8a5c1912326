WITH windowed AS (
    SELECT *, make_timestamp((epoch_us(started_at) // 900000000 - unnest(range(4))) * 900000000) AS window_start
    FROM distinct_calls
)
SELECT endpoint_id, window_start, count(*) AS call_count, count(failure) AS error_count,
       count(*) FILTER (failure = 'http' AND error_code = 429) AS rate_limited_count,
       error_count / call_count AS error_rate, avg(duration_ms) FILTER (failure IS NULL) AS mean_success_ms
FROM windowed
GROUP BY endpoint_id, window_start
