WITH sides(price_date, token_address, amount, other_token, other_amount) AS (
    SELECT block_date, token0, amount0, token1, amount1 FROM ${swaps} WHERE rate IS NOT NULL
    UNION ALL
    SELECT block_date, token1, amount1, token0, amount0 FROM ${swaps} WHERE rate IS NOT NULL
)
SELECT s.price_date, s.token_address, count(*) AS observations,
       sum(abs(other_amount) / pow(10, other.decimals) * p.price_usd) AS volume_usd,
       volume_usd / sum(abs(amount) / pow(10, own.decimals)) AS price_usd
FROM sides s
JOIN ${token_list} own ON own.address = s.token_address AND own.decimals IS NOT NULL
JOIN ${token_list} other ON other.address = other_token AND other.decimals IS NOT NULL
JOIN ${prices} p ON p.token_address = other_token AND p.price_date = s.price_date AND p.price_usd > 0
GROUP BY s.price_date, s.token_address
