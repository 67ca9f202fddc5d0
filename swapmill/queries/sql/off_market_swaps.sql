WITH medians AS (
    SELECT pool_address, block_date, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS median_rate
    FROM ${swaps} WHERE rate IS NOT NULL GROUP BY pool_address, block_date HAVING count(*) >= 5
)
SELECT tx_hash, log_index, pool_address, block_date, rate, median_rate, rate / median_rate AS rate_ratio
FROM ${swaps} JOIN medians USING (pool_address, block_date)
WHERE rate_ratio > 1.25 OR rate_ratio < 0.8
