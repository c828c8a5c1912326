SELECT p.publish_seq, chain_id, block_number, p.hash,
       arg_max(other.hash, other.publish_seq) = p.hash AS on_chain,
       bool_or(other.publish_seq < p.publish_seq AND other.hash = p.hash) AS is_repeat,
       min(other.publish_seq) FILTER (other.publish_seq > p.publish_seq AND other.hash <> p.hash) AS replaced_by_seq
FROM published_blocks p JOIN published_blocks other USING (chain_id, block_number)
GROUP BY p.publish_seq, chain_id, block_number, p.hash
