WITH items AS (
    SELECT chain_id, block_number, tx_position, (generate_subscripts(tx.access_list, 1) - 1)::INT AS item_position,
           lower(tx.tx_hash) AS tx_hash, unnest(tx.access_list) AS item
    FROM current_transactions
)
SELECT chain_id, block_number, tx_position, item_position,
       (generate_subscripts(item.storage_keys, 1) - 1)::INT AS key_position, tx_hash,
       lower(item.address) AS address, lower(unnest(item.storage_keys)) AS storage_key
FROM items
UNION ALL
SELECT chain_id, block_number, tx_position, item_position, -1, tx_hash, lower(item.address), NULL
FROM items
WHERE coalesce(len(item.storage_keys), 0) = 0
