SELECT f.block_time, f.block_number, f.tx_hash, f.log_index, f.pool_address,
       coalesce(p.token0, s.token0) AS token0, coalesce(p.token1, s.token1) AS token1,
       f.amount0::VARCHAR AS amount0, f.amount1::VARCHAR AS amount1, f.sender, f.origin,
       CASE WHEN coalesce(p.token0, s.token0) IS NULL THEN 'unknown_pair'
            WHEN r.problem = 'different' THEN 'corrected' ELSE 'added' END AS outcome
FROM ${swap_events} f
JOIN ${reconcile_feed} r ON r.tx_hash = f.tx_hash AND r.log_index = f.log_index
LEFT JOIN ${pool_list} p ON p.pool_address = f.pool_address
LEFT JOIN ${swaps} s
  ON s.tx_hash = f.tx_hash AND s.log_index = f.log_index AND s.pool_address = f.pool_address
WHERE f.reason IS NULL
