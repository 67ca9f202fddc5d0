SELECT p.pool_address, p.token0 AS token0_address, t0.symbol AS token0_symbol, t0.name AS token0_name,
       p.token1 AS token1_address, t1.symbol AS token1_symbol, t1.name AS token1_name, p.fee_bps,
       count(s.tx_hash) AS total_swap_count, coalesce(sum(s.volume_usd), 0) AS total_volume_usd
FROM ${pool_list} p
LEFT JOIN ${token_list} t0 ON t0.address = p.token0
LEFT JOIN ${token_list} t1 ON t1.address = p.token1
LEFT JOIN ${valued_swaps} s ON s.pool_address = p.pool_address
GROUP BY ALL
