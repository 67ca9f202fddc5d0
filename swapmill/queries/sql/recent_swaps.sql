SELECT pool_address,
       (row_number() OVER (PARTITION BY pool_address ORDER BY block_time DESC, tx_hash, log_index))::INT
           AS place,
       block_time, tx_hash, log_index, token0, token1,
       amount0::VARCHAR AS amount0, amount1::VARCHAR AS amount1, sender, origin
FROM ${swaps} QUALIFY place <= 20
