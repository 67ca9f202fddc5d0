-- All swaps with their USD volume.
SELECT s.*, coalesce(abs(s.amount0) / pow(10, t.decimals) * p.price_usd, 0) AS volume_usd
FROM ${swaps} s
LEFT JOIN ${token_list} t ON t.address = s.token0
LEFT JOIN ${prices} p ON p.token_address = s.token0 AND p.price_date = s.block_date
