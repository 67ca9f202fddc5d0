WITH changes AS ${position_changes}, swaps AS ${seen_liquidity}, events AS (
    SELECT pool_address, block_date, block_number, log_index, tx_hash, 0 AS kind, tick FROM changes
    UNION ALL SELECT pool_address, block_date, block_number, log_index, tx_hash, 1, tick FROM swaps
), days AS (
    SELECT pool_address, unnest(generate_series(min(block_date), max(block_date), INTERVAL 1 DAY))::DATE AS day
    FROM events GROUP BY pool_address
), closes AS (
    SELECT pool_address, day, last(tick ORDER BY block_number, log_index, tx_hash, kind) AS close_tick
    FROM days JOIN events USING (pool_address) WHERE block_date <= day GROUP BY ALL
), open_positions AS (
    SELECT pool_address, day, sum(liquidity_delta)::DOUBLE AS size,
           pow(1.0001, tick_lower / 2) AS low, pow(1.0001, tick_upper / 2) AS high,
           pow(1.0001, least(greatest(close_tick, tick_lower), tick_upper) / 2) AS root
    FROM closes JOIN changes USING (pool_address) WHERE funded AND block_date <= day
    GROUP BY pool_address, day, close_tick, provider, tick_lower, tick_upper HAVING sum(liquidity_delta) > 0
), holdings AS (
    SELECT pool_address, day, count(*) AS n,
           sum(size * (1 / root - 1 / high)) AS held0, sum(size * (root - low)) AS held1
    FROM open_positions GROUP BY ALL
), fees AS (
    SELECT pool_address, block_date AS day,
           sum(greatest(amount0, 0)::DOUBLE * part) AS fees0, sum(greatest(amount1, 0)::DOUBLE * part) AS fees1
    FROM (SELECT *, fee_ppm / 1e6 * seen / greatest(seen, active_liquidity::HUGEINT) AS part FROM swaps)
    WHERE seen > 0 GROUP BY ALL
), quotes AS (
    SELECT token_address, price_date, price_usd::DOUBLE / pow(10, decimals) AS usd
    FROM token_prices JOIN tokens ON address = token_address WHERE price_usd > 0
)
SELECT lower(hex(pool_address)) AS pool_address, day AS block_date, close_tick, coalesce(n, 0) AS positions,
       coalesce(held0, 0) AS locked0, coalesce(held1, 0) AS locked1,
       locked0 * q0.usd + locked1 * q1.usd AS locked_usd,
       coalesce(fees0, 0) * q0.usd + coalesce(fees1, 0) * q1.usd AS fees_usd
FROM closes
JOIN pools USING (pool_address)
LEFT JOIN holdings USING (pool_address, day)
LEFT JOIN fees USING (pool_address, day)
ASOF LEFT JOIN quotes q0 ON q0.token_address = token0 AND day >= q0.price_date
ASOF LEFT JOIN quotes q1 ON q1.token_address = token1 AND day >= q1.price_date
