SELECT pool_address, provider, tick_lower, tick_upper, sum(delta)::VARCHAR AS liquidity,
       count(*) AS changes, max(block_time) AS last_change
FROM ${liquidity_changes} GROUP BY ALL
