SELECT pool_address, block_time AS silent_from,
       lead(block_time) OVER (PARTITION BY pool_address ORDER BY block_time) AS resumed_at,
       epoch(coalesce(resumed_at, TIMESTAMP '2024-01-31 02:00:00') - block_time) / 3600 AS silent_hours
FROM (SELECT DISTINCT pool_address, block_time FROM ${swaps})
QUALIFY silent_hours > 24
