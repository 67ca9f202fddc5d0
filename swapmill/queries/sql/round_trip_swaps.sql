SELECT tx_hash, log_index, following.tx_hash AS next_tx_hash, following.log_index AS next_log_index,
       origin, pool_address, epoch(following.block_time - block_time) AS held_seconds,
       (amount1 + following.amount1)::VARCHAR AS net_amount1
FROM (
    SELECT *, lead(s) OVER (
        PARTITION BY origin, pool_address ORDER BY block_time, log_index, tx_hash) AS following
    FROM ${swaps} s WHERE rate IS NOT NULL AND origin IS NOT NULL
)
WHERE tx_hash <> following.tx_hash AND held_seconds <= 3600
  AND abs(amount0 + following.amount0) <= abs(amount0) // 100
