SELECT fetch_id, tx_position, lower(tx.tx_hash) AS tx_hash, as_bigint(tx.nonce) AS nonce,
       lower(tx.block_hash) AS block_hash, as_bigint(tx.block_number) AS block_number,
       as_bigint(tx.transaction_index) AS transaction_index,
       coalesce(lower(tx.from_address), '0x' || repeat('0', 40)) AS from_address, lower(tx.to_address) AS to_address,
       as_number(tx.tx_value)::VARCHAR AS tx_value, as_number(tx.gas_price)::VARCHAR AS gas_price,
       as_number(tx.gas)::VARCHAR AS gas, lower(tx.tx_input) AS tx_input, coalesce(as_bigint(tx.v), 0) AS v,
       coalesce(as_number(tx.r)::VARCHAR, '0') AS r, coalesce(as_number(tx.s)::VARCHAR, '0') AS s,
       TRY_CAST(as_bigint(tx.tx_type) AS INT) AS tx_type,
       CASE as_bigint(tx.tx_type) WHEN 0 THEN 'LEGACY' WHEN 1 THEN 'ACCESS_LIST' WHEN 2 THEN 'DYNAMIC_FEE' END
           AS type_name,
       as_number(tx.max_priority_fee_per_gas)::VARCHAR AS max_priority_fee_per_gas,
       as_number(tx.max_fee_per_gas)::VARCHAR AS max_fee_per_gas
FROM fetched_transactions
