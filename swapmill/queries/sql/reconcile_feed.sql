SELECT tx_hash, log_index,
       CASE WHEN s.sender IS NULL THEN 'missing_in_store'
            WHEN f.sender IS NULL THEN 'missing_in_feed' ELSE 'different' END AS problem,
       CASE WHEN problem = 'different' THEN concat_ws(',',
           if(f.amount0 <> s.amount0, 'amount0', NULL),
           if(f.amount1 <> s.amount1, 'amount1', NULL),
           if(f.block_number <> s.block_number, 'block_number', NULL),
           if(f.block_time <> s.block_time, 'block_time', NULL),
           if(f.origin IS DISTINCT FROM s.origin, 'origin', NULL),
           if(f.pool_address <> s.pool_address, 'pool_address', NULL),
           if(f.sender <> s.sender, 'sender', NULL)) END AS differing
FROM (SELECT * FROM ${swap_events} WHERE reason IS NULL) f
FULL JOIN ${swaps} s USING (tx_hash, log_index)
WHERE differing IS DISTINCT FROM ''
