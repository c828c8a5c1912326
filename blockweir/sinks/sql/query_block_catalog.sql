SELECT request_id,
       count(publish_seq) AS row_count,
       count(DISTINCT block_number) AS block_count,
       count(DISTINCT block_number || ':' || lower(hash)) AS version_count,
       count(DISTINCT block_partition) AS partition_count,
       coalesce(sum(octet_length(block_data)), 0)::BIGINT AS payload_bytes,
       max(publish_seq) AS last_publish_seq
FROM read_requests r LEFT JOIN published_blocks p
    ON r.chain_id = p.chain_id AND block_number BETWEEN from_block AND to_block
    AND block_partition BETWEEN from_block // 100000 AND to_block // 100000
WHERE kind = 'range'
GROUP BY request_id
