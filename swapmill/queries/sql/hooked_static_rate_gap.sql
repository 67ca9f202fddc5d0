SELECT tx_hash, log_index, pool_address, rate,
       last_value(if(pool_kind = 'Static', rate, NULL) IGNORE NULLS) OVER pair AS static_rate,
       rate / static_rate AS rate_ratio,
       epoch(block_time - max(if(pool_kind = 'Static', block_time, NULL)) OVER pair) AS age_seconds
FROM ${target_swaps} WHERE rate IS NOT NULL
WINDOW pair AS (PARTITION BY token0, token1 ORDER BY block_time, log_index, tx_hash)
QUALIFY pool_kind = 'Hooked'
