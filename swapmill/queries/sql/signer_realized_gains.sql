WITH trades AS (
    SELECT origin, pool_address, rate, amount0 < 0 AS buys, abs(amount0) AS units,
           sum(units) OVER (PARTITION BY origin, pool_address, buys
                            ORDER BY block_time, log_index, tx_hash) - units AS earlier,
           sum(if(buys, units, 0)) OVER book AS bought, sum(if(buys, 0, units)) OVER book AS sold
    FROM ${swaps} WHERE rate IS NOT NULL AND origin IS NOT NULL
    WINDOW book AS (PARTITION BY origin, pool_address)
)
SELECT origin, pool_address, least(bought, sold)::VARCHAR AS matched_amount0,
       (bought - sold)::VARCHAR AS open_amount0,
       sum(used * rate) FILTER (buys) AS cost1, sum(used * rate) FILTER (NOT buys) AS proceeds1,
       proceeds1 / cost1 AS return_ratio
FROM (SELECT *, greatest(0, least(units, least(bought, sold) - earlier)) AS used FROM trades)
WHERE bought > 0 AND sold > 0 GROUP BY origin, pool_address, bought, sold
