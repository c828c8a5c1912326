WITH first_fetches AS (
    SELECT chain_id, floor(epoch(fetched_at))::BIGINT AS fetched, as_bigint(block_timestamp) AS mined
    FROM raw_blocks WHERE NOT is_light
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY chain_id, lower(block_hash))
), days AS (
    SELECT chain_id, DATE '1970-01-01' + (fetched // 86400)::INT AS fetch_day, list_sort(list(fetched - mined)) AS lags
    FROM first_fetches WHERE mined <= 253402300799 GROUP BY ALL
)
SELECT chain_id, fetch_day, len(lags) AS block_count, list_avg(lags) AS mean_lag_s,
       lags[ceil(len(lags) * 50 / 100)::BIGINT] AS median_lag_s, lags[ceil(len(lags) * 95 / 100)::BIGINT] AS p95_lag_s,
       lags[-1] AS max_lag_s
FROM days
