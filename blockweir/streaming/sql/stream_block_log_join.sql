SELECT fetch_id, b.block_number, lower(b.block_hash) AS block_hash, count(DISTINCT as_bigint(log_index)) AS log_count,
       timezone('UTC', max(l.fetched_at)) AS last_log_at
FROM raw_blocks b LEFT JOIN raw_logs l
  ON l.chain_id = b.chain_id AND lower(l.block_hash) = lower(b.block_hash)
 AND abs(epoch_us(l.fetched_at) - epoch_us(b.fetched_at)) <= 600000000
WHERE NOT is_light
GROUP BY ALL
