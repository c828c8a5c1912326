WITH buckets AS (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1', '2.5', '5', '10', '+Inf']) AS le
    FROM (SELECT DISTINCT * FROM task_timings WHERE duration_ms IS NOT NULL)
)
SELECT task_type, le,
       count(*) FILTER (le = '+Inf' OR duration_ms <= TRY_CAST(le AS DECIMAL(9, 3)) * 1000) AS bucket_count,
       count(*) AS total_count, sum(duration_ms)::BIGINT AS total_ms
FROM buckets
GROUP BY task_type, le
