SELECT row_number() OVER (ORDER BY block_time DESC, tx_hash, log_index) AS place,
       tx_hash, log_index, block_time, block_number, pool_address, token0, token1,
       amount0::VARCHAR AS amount0, amount1::VARCHAR AS amount1, sender, origin
FROM ${swaps}
WHERE pool_address = (SELECT pool_address FROM ${swaps} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
