SELECT fetch_id, chain_id, block_number, lower(block_hash) AS block_hash, lower(parent_hash) AS parent_hash,
       lower(miner) AS author, lower(state_root) AS state_root, lower(transactions_root) AS transactions_root,
       lower(receipts_root) AS receipts_root, as_number(gas_used)::VARCHAR AS gas_used,
       as_number(gas_limit)::VARCHAR AS gas_limit, lower(extra_data) AS extra_data, lower(logs_bloom) AS logs_bloom,
       as_number(block_timestamp)::VARCHAR AS block_timestamp, as_number(difficulty)::VARCHAR AS difficulty,
       coalesce(as_number(total_difficulty)::VARCHAR, '0') AS total_difficulty,
       list_transform(coalesce(seal_fields, []), lambda field: lower(field)) AS seal_fields,
       as_bigint(block_size) AS block_size, as_number(base_fee_per_gas)::VARCHAR AS base_fee_per_gas,
       coalesce(lower(nonce), '0x0000000000000000') AS nonce
FROM raw_blocks
