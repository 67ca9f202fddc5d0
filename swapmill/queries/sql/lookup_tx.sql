WITH facts AS ${insert_new_facts}
SELECT tx_hash, log_index, s.block_time, block_number, s.pool_address, s.token0, s.token1,
       s.amount0::VARCHAR AS amount0, s.amount1::VARCHAR AS amount1, sender, origin,
       price0_usd, price1_usd, is_contract, flow_source, hop_index, gas_used
FROM ${swaps} s LEFT JOIN facts USING (tx_hash, log_index)
WHERE tx_hash = (SELECT tx_hash FROM facts GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
