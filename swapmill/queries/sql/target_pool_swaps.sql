SELECT tx_hash, block_time, pool_address,
       amount0::VARCHAR AS amount0, amount1::VARCHAR AS amount1, sender
FROM ${target_swaps}
