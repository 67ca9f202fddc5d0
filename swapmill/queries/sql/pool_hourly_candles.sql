SELECT pool_address, date_trunc('hour', block_time) AS hour_start,
       first(rate ORDER BY block_time, log_index, tx_hash) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate,
       last(rate ORDER BY block_time, log_index, tx_hash) AS close_rate,
       sum(abs(amount1)) / sum(abs(amount0)) AS mean_rate, count(*) AS swaps,
       sum(abs(amount0))::VARCHAR AS volume0, sum(abs(amount1))::VARCHAR AS volume1
FROM ${swaps} WHERE rate IS NOT NULL GROUP BY ALL
