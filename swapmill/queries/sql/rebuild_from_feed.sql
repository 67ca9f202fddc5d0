WITH recent AS (SELECT * FROM ${prices} WHERE price_date BETWEEN '2024-01-02' AND '2024-01-31')
SELECT block_time, s.tx_hash, log_index, pool_address, token0, token1, amount0, amount1,
       coalesce(p0.price_usd, 0) AS price0_usd, coalesce(p1.price_usd, 0) AS price1_usd,
       sender AS trader,
       coalesce(v.is_contract, l.is_contract, false) AS is_contract,
       CASE WHEN v.is_contract THEN 'Contract'
            ELSE coalesce(l.flow_source, if(v.address IS NULL, 'Other', 'EOA')) END AS flow_source,
       (row_number() OVER (PARTITION BY s.tx_hash ORDER BY log_index))::INT AS hop_index,
       coalesce(g.gas_used, found.gas_used) AS gas_used
FROM ${stream_index_swaps} s
LEFT JOIN recent p0 ON p0.token_address = token0 AND p0.price_date = block_time::DATE
LEFT JOIN recent p1 ON p1.token_address = token1 AND p1.price_date = block_time::DATE
LEFT JOIN ${init_store} l ON l.address = sender
LEFT JOIN ${code_verdicts} v ON v.address = if(l.address IS NULL OR NOT l.is_contract, sender, NULL)
LEFT JOIN ${gas} g ON g.tx_hash = s.tx_hash
LEFT JOIN ${stream_match_gas} found ON found.tx_hash = s.tx_hash
