SELECT block_date, pool_address, count(*) AS swaps, count(DISTINCT sender) AS senders,
       min(block_time) AS first_time, max(block_time) AS last_time,
       sum(amount0)::VARCHAR AS net_amount0, sum(amount1)::VARCHAR AS net_amount1
FROM ${swaps} GROUP BY ALL
