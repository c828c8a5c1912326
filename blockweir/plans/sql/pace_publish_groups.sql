WITH RECURSIVE queued AS MATERIALIZED (
    SELECT s.*, chain_id, publish_seq, created_at * 1000000 AS ready, octet_length(block_data) AS size,
           row_number() OVER (PARTITION BY rate, chain_id ORDER BY created_at, publish_seq) AS place
    FROM published_blocks, (VALUES (1000000, 10000000, 1000), (1000, 65536, 20)) s(rate, max_bytes, max_rows)
), walked AS (
    SELECT rate, chain_id, place, ready, publish_seq AS first_seq, 1 AS held, size AS filled, ready AS send_us
    FROM queued WHERE place = 1
    UNION ALL
    SELECT rate, chain_id, place, ready, if(joins, first_seq, publish_seq), if(joins, held + 1, 1),
           if(joins, filled + size, size), if(joins, send_us, greatest(ready, send_us + filled * 1000000 // rate))
    FROM (
        SELECT q.*, first_seq, held, filled, send_us,
               q.ready = w.ready AND held < max_rows AND filled + size <= max_bytes AS joins
        FROM walked w JOIN queued q ON q.rate = w.rate AND q.chain_id = w.chain_id AND q.place = w.place + 1)
)
SELECT rate::BIGINT AS bytes_per_second, chain_id, first_seq, count(*) AS row_count, max(filled) AS total_bytes, send_us,
       send_us + max(filled) * 1000000 // rate AS done_us, send_us - ready AS wait_us
FROM walked
GROUP BY rate, chain_id, first_seq, send_us, ready
