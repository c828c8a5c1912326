WITH fees AS (
    SELECT chain_id, block_day,
           CASE coalesce(as_number(tx.tx_type)::VARCHAR::DOUBLE, 0)
                WHEN 0 THEN 'LEGACY' WHEN 1 THEN 'ACCESS_LIST' WHEN 2 THEN 'DYNAMIC_FEE' ELSE 'OTHER' END AS type_name,
           as_number(tx.gas_price)::VARCHAR::DOUBLE AS stated, as_number(tx.max_fee_per_gas)::VARCHAR::DOUBLE AS cap,
           (as_number(base_fee_per_gas) + as_number(tx.max_priority_fee_per_gas))::VARCHAR::DOUBLE AS offered,
           coalesce(stated, if(cap IS NULL OR offered IS NULL, NULL, least(cap, offered))) AS price
    FROM current_transactions WHERE block_day IS NOT NULL
)
SELECT chain_id, block_day, type_name, count(*) AS tx_count, count(price) AS priced_count, avg(price) AS mean_price,
       list(price ORDER BY price NULLS LAST)[(count(price) + 1) // 2] AS median_price, max(price) AS max_price
FROM fees
GROUP BY ALL
