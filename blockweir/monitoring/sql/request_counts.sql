SELECT coalesce(if(starts_with(url, 'archive:'), url[9:], url), 'unknown') AS endpoint, rpc_method,
       CASE WHEN url IS NULL THEN 'unknown' WHEN starts_with(url, 'archive:') THEN 'Archive' ELSE 'Light' END
           AS node_kind,
       if(failure IS NULL, 'success', 'error') AS status, count(*) AS request_count
FROM distinct_calls LEFT JOIN rpc_endpoints USING (endpoint_id)
GROUP BY ALL
