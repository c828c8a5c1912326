-- Which copy counts. Every statement can read these.
WITH current_blocks AS (
    SELECT * REPLACE (lower(block_hash) AS block_hash, lower(parent_hash) AS parent_hash),
           as_day(block_timestamp) AS block_day, coalesce(len(transactions), 0) AS tx_count
    FROM raw_blocks
    WHERE NOT is_light
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY chain_id, block_number)
), current_transactions AS (
    SELECT chain_id, block_number, block_hash, block_day, base_fee_per_gas,
           (generate_subscripts(transactions, 1) - 1)::INT AS tx_position, unnest(transactions) AS tx
    FROM current_blocks
), fetched_transactions AS (
    SELECT fetch_id, is_light, chain_id, block_number, lower(block_hash) AS block_hash,
           (generate_subscripts(transactions, 1) - 1)::INT AS tx_position, unnest(transactions) AS tx
    FROM raw_blocks
), placed_logs AS (
    SELECT * REPLACE (lower(block_hash) AS block_hash, lower(tx_hash) AS tx_hash, lower(address) AS address,
                      as_bigint(log_index) AS log_index, as_bigint(block_number) AS block_number)
    FROM raw_logs
    WHERE block_hash IS NOT NULL AND as_bigint(raw_logs.log_index) IS NOT NULL
), distinct_logs AS (
    SELECT * FROM placed_logs
    QUALIFY row_number() OVER (PARTITION BY chain_id, block_hash, log_index ORDER BY log_id DESC) = 1
), log_counts AS (
    SELECT chain_id, block_hash, count(*) AS log_count FROM distinct_logs GROUP BY ALL
), job_blocks AS (
    SELECT * REPLACE (lower(block_hash) AS block_hash, lower(parent_hash) AS parent_hash)
    FROM raw_blocks
    WHERE NOT is_light
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY job_id, block_number)
), canonical_rows AS (
    SELECT * FROM published_blocks
    QUALIFY publish_seq = max(publish_seq) OVER (PARTITION BY chain_id, block_number)
), distinct_calls AS (
    SELECT DISTINCT * FROM rpc_calls
), current_transfers AS (
    SELECT chain_id, b.block_number, log_index, tx_hash, address AS token,
           '0x' || lower(right(topics[2], 40)) AS from_address, '0x' || lower(right(topics[3], 40)) AS to_address,
           as_number(log_data) AS amount
    FROM distinct_logs JOIN current_blocks b USING (chain_id, block_hash)
    WHERE removed IS NOT TRUE AND len(topics) = 3 AND is_quantity(log_data)
      AND lower(topics[1]) = '0x668c031690665e722a3e2cd910695acb02655c33cbdc10df307b939b14f9cc8b'
)
