SELECT block_time, tx_hash, log_index, pool_address, s.token0, s.token1, amount0, amount1,
       coalesce(p0.price_usd, 0) AS price0_usd, coalesce(p1.price_usd, 0) AS price1_usd, sender AS trader,
       coalesce(is_contract, false) AS is_contract, coalesce(flow_source, 'Other') AS flow_source,
       (row_number() OVER (PARTITION BY tx_hash ORDER BY log_index))::INT AS hop_index, gas_used,
       if(pool_kind = 'Hooked', TIMESTAMP '2024-01-31 02:00:00', TIMESTAMP '2024-01-31 03:00:00') AS created_at,
       if(pool_kind = 'Hooked', row_number() OVER (PARTITION BY tx_hash, pool_kind ORDER BY log_index), NULL)::INT
           AS old_hop_index
FROM ${stream_index_swaps} s
JOIN ${pool_list} USING (pool_address)
LEFT JOIN ${gas} USING (tx_hash)
LEFT JOIN ${stored_labels} ON address = sender
LEFT JOIN ${prices} p0 ON p0.token_address = s.token0 AND p0.price_date = block_time::DATE
LEFT JOIN ${prices} p1 ON p1.token_address = s.token1 AND p1.price_date = block_time::DATE
