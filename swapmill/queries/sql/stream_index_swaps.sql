SELECT block_time, block_number, tx_hash, log_index, pool_address, token0, token1,
       amount0::VARCHAR AS amount0, amount1::VARCHAR AS amount1, sender, origin
FROM ${swap_events} JOIN ${pool_list} USING (pool_address)
WHERE reason IS NULL AND is_target
