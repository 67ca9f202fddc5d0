SELECT pool_address, tick, lead(tick) OVER upwards AS next_tick, net::VARCHAR AS net_liquidity,
       (sum(net) OVER upwards)::VARCHAR AS active_liquidity
FROM (
    SELECT pool_address, tick, sum(step) AS net
    FROM (SELECT pool_address, unnest([tick_lower, tick_upper]) AS tick, unnest([delta, -delta]) AS step
          FROM ${liquidity_changes})
    GROUP BY ALL HAVING net <> 0
)
WINDOW upwards AS (PARTITION BY pool_address ORDER BY tick)
