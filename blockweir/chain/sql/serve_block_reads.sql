WITH requests AS (
    SELECT *, (SELECT max(block_number) FROM published_blocks p WHERE p.chain_id = r.chain_id) AS head
    FROM read_requests r
), found AS (
    SELECT request_id, block_number, hash
    FROM requests JOIN canonical_rows USING (chain_id)
    WHERE CASE kind WHEN 'latest' THEN block_number = head
                    WHEN 'number' THEN block_number = from_block
                    WHEN 'list' THEN list_contains(block_numbers, block_number)
                    WHEN 'range' THEN block_number BETWEEN from_block AND to_block END
)
SELECT request_id, block_number,
       CASE WHEN block_number IS NOT NULL THEN 'OK'
            WHEN kind = 'range'
                 AND (from_block IS NULL OR to_block IS NULL OR from_block > to_block OR from_block > head)
                THEN 'BAD_RANGE'
            ELSE 'NOT_FOUND' END AS status,
       hash
FROM requests LEFT JOIN found USING (request_id)
