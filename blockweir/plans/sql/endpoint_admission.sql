WITH last_probes AS (
    SELECT * FROM endpoint_probes QUALIFY probe_id = max(probe_id) OVER (PARTITION BY job_id, endpoint_id, probe)
), passes AS (
    SELECT job_id, endpoint_id, coalesce(list(probe) FILTER (passed), []) AS probes,
           max(reported_chain_id) FILTER (passed AND probe = 'chain_id') AS reported_chain_id
    FROM last_probes GROUP BY ALL
), endpoints AS (
    SELECT job_id, endpoint_id, list_has_all(probes, ['integrity', 'chain_id', 'blocks']) AS serves_blocks,
           list_has_all(probes, ['integrity', 'chain_id', 'logs']) AS serves_logs,
           serves_blocks OR serves_logs AS usable, reported_chain_id
    FROM passes
)
SELECT *, CASE WHEN NOT bool_or(usable) OVER job THEN 'NO_USABLE_ENDPOINT'
               WHEN count(DISTINCT if(usable, reported_chain_id, NULL)) OVER job > 1 THEN 'CHAIN_MISMATCH'
               ELSE 'OK' END AS job_verdict
FROM endpoints
WINDOW job AS (PARTITION BY job_id)
