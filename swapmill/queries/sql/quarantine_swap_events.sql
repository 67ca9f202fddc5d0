SELECT tx_hash, log_index, block_number, pool_address,
       coalesce(e.reason, 'unknown_pool') AS reason, params
FROM ${swap_events} e LEFT JOIN ${pool_list} p USING (pool_address)
WHERE e.reason IS NOT NULL OR p.is_target IS NULL
