WITH nonces AS (
    SELECT chain_id, lower(tx.from_address) AS from_address, as_bigint(tx.nonce) AS nonce FROM current_transactions
)
SELECT chain_id, from_address, count(*) AS tx_count, min(nonce) AS first_nonce, max(nonce) AS last_nonce,
       last_nonce - first_nonce - (count(DISTINCT nonce) - 1) AS missing_nonces,
       count(*) - count(DISTINCT nonce) AS reused_nonces
FROM nonces
WHERE from_address IS NOT NULL AND nonce IS NOT NULL
GROUP BY chain_id, from_address
HAVING missing_nonces > 0 OR reused_nonces > 0
