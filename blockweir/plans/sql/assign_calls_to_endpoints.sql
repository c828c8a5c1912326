WITH turns AS (
    SELECT *, if(starts_with(url, 'archive:'), 'Archive', 'Light') AS node_kind, unnest(range(weight)) AS lap
    FROM rpc_endpoints
), cycles AS (
    SELECT chain_id, node_kind, list(endpoint_id ORDER BY weight, endpoint_id) AS classic,
           list(endpoint_id ORDER BY lap, weight, endpoint_id) AS interleaved
    FROM turns GROUP BY ALL
), calls AS (
    SELECT call_id, chain_id, if(rpc_method = 'get_logs', 'Archive', 'Light') AS node_kind,
           row_number() OVER (PARTITION BY chain_id, node_kind ORDER BY call_id) - 1 AS turn
    FROM distinct_calls LEFT JOIN ingest_jobs USING (job_id)
)
SELECT call_id, node_kind, classic[turn % len(classic) + 1] AS classic_endpoint_id,
       interleaved[turn % len(interleaved) + 1] AS interleaved_endpoint_id
FROM calls LEFT JOIN cycles USING (chain_id, node_kind)
