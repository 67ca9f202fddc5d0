WITH gains AS (
    SELECT tx_hash, token, -sum(amount) AS gain
    FROM (SELECT tx_hash, unnest([token0, token1]) AS token, unnest([amount0, amount1]) AS amount
          FROM ${swaps})
    GROUP BY ALL
), transactions AS (
    SELECT tx_hash, min(block_date) AS block_date, count(*) AS swaps FROM ${swaps} GROUP BY tx_hash
)
SELECT tx_hash, token AS token_address, block_date, swaps, g.gain::VARCHAR AS gain,
       g.gain / pow(10, decimals) * price_usd AS gain_usd
FROM gains g JOIN transactions USING (tx_hash)
LEFT JOIN ${token_list} t ON t.address = token
LEFT JOIN ${prices} p ON p.token_address = token AND p.price_date = block_date
WHERE swaps > 1 AND g.gain > 0 AND tx_hash NOT IN (SELECT tx_hash FROM gains WHERE gain < 0)
