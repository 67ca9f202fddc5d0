WITH rated AS (SELECT * FROM ${target_swaps} WHERE rate IS NOT NULL),
quotes AS (
    SELECT pool_address, block_time, first(rate ORDER BY log_index, tx_hash) AS later
    FROM rated GROUP BY ALL
)
SELECT s.pool_address, flow_source, count(*) AS swaps, count(later) AS marked_swaps,
       avg(if(amount0 < 0, later / rate, rate / later)) AS mean_outcome
FROM rated s ASOF LEFT JOIN quotes q
  ON q.pool_address = s.pool_address AND s.block_time + INTERVAL 300 SECONDS <= q.block_time
GROUP BY ALL
