WITH known AS (SELECT * FROM ${prices} WHERE price_usd > 0)
SELECT tx_hash, log_index,
       p0.price_usd AS price0_usd, (block_date - p0.price_date)::INT AS price0_age_days,
       p1.price_usd AS price1_usd, (block_date - p1.price_date)::INT AS price1_age_days
FROM ${target_swaps}
ASOF LEFT JOIN known p0 ON p0.token_address = token0 AND block_date >= p0.price_date
ASOF LEFT JOIN known p1 ON p1.token_address = token1 AND block_date >= p1.price_date
