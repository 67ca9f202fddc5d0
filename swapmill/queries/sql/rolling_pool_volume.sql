WITH days AS (
    SELECT pool_address, unnest(generate_series(
        min(block_date), (SELECT max(block_date) FROM ${swaps}), INTERVAL 1 DAY))::DATE AS day
    FROM ${swaps} GROUP BY pool_address
)
SELECT d.pool_address, day AS block_date, count(*) FILTER (s.block_date = day) AS swaps,
       count(sender) AS swaps_7d, count(DISTINCT sender) AS traders_7d,
       coalesce(sum(volume_usd), 0) AS volume_usd_7d
FROM days d
LEFT JOIN ${valued_swaps} s ON s.pool_address = d.pool_address AND s.block_date BETWEEN day - 6 AND day
GROUP BY d.pool_address, day
