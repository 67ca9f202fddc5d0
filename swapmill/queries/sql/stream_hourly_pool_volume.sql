SELECT pool_address, date_trunc('hour', block_time) AS hour_start, count(*) AS swaps,
       sum(abs(amount0))::VARCHAR AS volume0, sum(abs(amount1))::VARCHAR AS volume1,
       sum(volume_usd) AS volume_usd
FROM ${valued_swaps} GROUP BY ALL
