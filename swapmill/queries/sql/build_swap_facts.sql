SELECT block_time, tx_hash, log_index, pool_address, token0, token1,
       amount0::VARCHAR AS amount0, amount1::VARCHAR AS amount1,
       coalesce(p0.price_usd, 0) AS price0_usd, coalesce(p1.price_usd, 0) AS price1_usd,
       sender AS trader, is_contract, flow_source,
       (row_number() OVER (PARTITION BY tx_hash ORDER BY log_index))::INT AS hop_index, gas_used
FROM ${target_swaps} s
LEFT JOIN ${gas} g USING (tx_hash)
LEFT JOIN ${prices} p0 ON p0.token_address = token0 AND p0.price_date = block_date
LEFT JOIN ${prices} p1 ON p1.token_address = token1 AND p1.price_date = block_date
