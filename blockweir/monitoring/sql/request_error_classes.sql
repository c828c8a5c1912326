SELECT endpoint_id,
       CASE WHEN failure = 'http' AND error_code = 429 THEN 'RateLimitExceeded'
            WHEN failure = 'http' AND error_code BETWEEN 403 AND 503 OR failure = 'unreachable' THEN 'ServerUnavailable'
            WHEN failure = 'http' AND error_code = 400 OR failure = 'rpc' AND error_code BETWEEN -32601 AND -32000
                THEN 'UnsupportedRequest'
            WHEN failure = 'decoder' THEN 'Serialization' WHEN failure = 'invalid_response' THEN 'BadData'
            WHEN failure = 'not_found' THEN 'DataNotFound' WHEN failure = 'timeout' THEN 'Timeout'
            ELSE 'Unknown' END AS error_class,
       count(*) AS call_count, count(DISTINCT job_id) AS job_count,
       timezone('UTC', min(started_at)) AS first_at, timezone('UTC', max(started_at)) AS last_at
FROM distinct_calls
WHERE failure IS NOT NULL
GROUP BY ALL
