WITH placed AS (
    SELECT *, row_number() OVER in_time AS place, lead(started_at) OVER in_time AS next_at,
           row_number() OVER (PARTITION BY endpoint_id, failure IS NULL ORDER BY started_at, call_id) AS among_alike
    FROM distinct_calls
    WINDOW in_time AS (PARTITION BY endpoint_id ORDER BY started_at, call_id)
)
SELECT endpoint_id, arg_min(call_id, place) AS first_call_id, count(*) AS failed_calls,
       timezone('UTC', min(started_at)) AS began_at, timezone('UTC', max(started_at)) AS last_failed_at,
       timezone('UTC', last(next_at ORDER BY place)) AS recovered_at, count(DISTINCT job_id) AS job_count
FROM placed
WHERE failure IS NOT NULL
GROUP BY endpoint_id, place - among_alike
HAVING count(*) >= 3
