SELECT sender AS trader, flow_source, sum(amount0)::VARCHAR AS sum_amount0,
       sum(amount1)::VARCHAR AS sum_amount1, count(*) AS swaps
FROM ${target_swaps} GROUP BY ALL
