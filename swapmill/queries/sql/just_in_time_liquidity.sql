WITH pairs AS (
    SELECT *, lead(log_index) OVER in_block AS removal_log_index
    FROM ${liquidity_changes}
    WINDOW in_block AS (PARTITION BY pool_address, provider, tick_lower, tick_upper, block_number
                        ORDER BY log_index, tx_hash)
    QUALIFY delta > 0 AND lead(delta) OVER in_block = -delta
)
SELECT p.tx_hash, p.log_index, removal_log_index, pool_address, provider, block_number,
       delta::VARCHAR AS liquidity, count(*) AS swaps_between
FROM pairs p JOIN ${swaps} s USING (pool_address, block_number)
WHERE s.log_index > p.log_index AND s.log_index < removal_log_index GROUP BY ALL
