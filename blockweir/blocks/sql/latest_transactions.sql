SELECT chain_id, lower(tx.tx_hash) AS tx_hash, fetch_id, block_number, block_hash, tx_position,
       lower(tx.from_address) AS from_address, lower(tx.to_address) AS to_address,
       as_number(tx.tx_value)::VARCHAR AS tx_value,
       count(*) OVER same AS copies, count(DISTINCT block_hash) OVER same AS block_versions
FROM fetched_transactions
WHERE tx.tx_hash IS NOT NULL
WINDOW same AS (PARTITION BY chain_id, lower(tx.tx_hash))
QUALIFY row_number() OVER (same ORDER BY fetch_id DESC, tx_position DESC) = 1
