WITH quantities AS (
    SELECT 'header' AS source, fetch_id AS row_id, -1 AS tx_position, field_name, raw_text
    FROM raw_blocks UNPIVOT (raw_text FOR field_name IN (
        gas_used, gas_limit, block_timestamp, difficulty, total_difficulty, block_size, base_fee_per_gas))
    UNION
    SELECT 'transaction', fetch_id, tx_position, field_name, raw_text
    FROM (SELECT fetch_id, tx_position, tx.* FROM fetched_transactions) UNPIVOT (raw_text FOR field_name IN (
        nonce, block_number, transaction_index, tx_value, gas_price, gas, v, r, s, tx_type,
        max_priority_fee_per_gas, max_fee_per_gas))
    UNION
    SELECT 'log', log_id, -1, field_name, raw_text
    FROM raw_logs UNPIVOT (raw_text FOR field_name IN (block_number, transaction_index, log_index, transaction_log_index))
)
SELECT * FROM quantities WHERE NOT is_quantity(raw_text)
