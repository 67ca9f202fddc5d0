SELECT pool_address, count(*) AS swaps,
       sum(amount0)::VARCHAR AS net_amount0, sum(amount1)::VARCHAR AS net_amount1,
       last(block_time ORDER BY block_number, log_index, tx_hash) AS last_time,
       last(tick ORDER BY block_number, log_index, tx_hash) AS last_tick
FROM ${swap_events} WHERE reason IS NULL GROUP BY pool_address
