WITH RECURSIVE sides(day, token, amount, other_token, other_amount) AS MATERIALIZED (
    SELECT block_date, token0, abs(amount0), token1, abs(amount1) FROM ${swaps} WHERE rate IS NOT NULL
    UNION ALL
    SELECT block_date, token1, abs(amount1), token0, abs(amount0) FROM ${swaps} WHERE rate IS NOT NULL
), priced(price_date, token_address, depth, unit_price_usd) USING KEY (price_date, token_address) AS (
    SELECT DISTINCT day, token, 0, price_usd / pow(10, decimals)
    FROM sides
    JOIN ${token_list} t ON t.address = token AND decimals IS NOT NULL
    JOIN ${prices} p ON p.token_address = token AND p.price_date = day AND price_usd > 0
    UNION ALL
    SELECT day, token, min(p.depth) + 1, sum(other_amount * p.unit_price_usd) / sum(amount)
    FROM sides JOIN priced p ON p.price_date = day AND p.token_address = other_token
    ANTI JOIN recurring.priced known ON known.price_date = day AND known.token_address = token
    GROUP BY day, token
)
SELECT * FROM priced
