WITH sides AS (
    SELECT chain_id, block_number, lower(unnest([tx.from_address, tx.to_address])) AS address,
           unnest([true, false]) AS sent, as_number(tx.tx_value) AS value
    FROM current_transactions
)
SELECT chain_id, address, count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
       coalesce((sum(value) FILTER (sent))::VARCHAR, '0') AS sent_value,
       coalesce((sum(value) FILTER (NOT sent))::VARCHAR, '0') AS received_value,
       min(block_number) AS first_block, max(block_number) AS last_block
FROM sides
WHERE address IS NOT NULL
GROUP BY ALL
