SELECT chain_id, block_number, coalesce(block_hash, lower(stored.hash)) AS hash,
       if(block_hash IS NULL OR block_hash = lower(stored.hash), lower(stored.parent_hash), fetched.parent_hash)
           AS parent_hash,
       CASE WHEN stored.hash IS NULL THEN 'INSERTED' WHEN block_hash IS NULL THEN 'KEPT'
            WHEN block_hash = lower(stored.hash) THEN 'UNCHANGED' ELSE 'UPDATED' END AS action,
       CASE WHEN block_hash <> lower(stored.hash) THEN lower(stored.hash) END AS replaced_hash
FROM canonical_rows stored FULL JOIN current_blocks fetched USING (chain_id, block_number)
