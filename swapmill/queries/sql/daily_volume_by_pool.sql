SELECT block_date, pool_address, count(*) AS swaps, sum(abs(amount0))::VARCHAR AS volume0,
       sum(abs(amount1))::VARCHAR AS volume1, sum(volume_usd) AS volume_usd
FROM ${target_swaps} WHERE block_date >= '2024-01-02' GROUP BY ALL
