SELECT event_name, block_time, block_number, tx_hash, log_index, pool_address, origin, params
FROM ${events} JOIN ${pool_list} USING (pool_address)
WHERE is_target AND event_name IN ('Swap', 'Initialize', 'ModifyLiquidity')
