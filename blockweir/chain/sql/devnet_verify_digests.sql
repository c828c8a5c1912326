SELECT mined_seq,
       '0x' || sha256(concat(
           'block-number=', block_number, ', parent-hash="', if(block_number = 0, 'None', parent_hash),
           '", data=', memo, ', tx-collection=',
           array_to_string(list_transform(transactions, lambda tx: tx.tx_hash), ''))) AS expected_hash,
       block_hash = expected_hash AS block_hash_ok,
       len(list_filter(transactions, lambda tx, nth: tx.tx_hash IS DISTINCT FROM '0x' || sha256(concat(
           block_number, '-', nth - 1, '-', tx.from_addr, '-', tx.to_addr, '-', tx.amount)))) AS bad_transactions
FROM devnet_blocks
