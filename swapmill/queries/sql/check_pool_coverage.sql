SELECT pool_address, pool_kind, count(tx_hash) AS swaps, swaps > 0 AS covered,
       max(block_time) AS latest_swap,
       epoch(TIMESTAMP '2024-01-31 02:00:00' - latest_swap) / 3600 AS age_hours,
       coalesce(age_hours <= 24, false) AS fresh
FROM ${pool_list} LEFT JOIN ${swaps} USING (pool_address)
WHERE is_target GROUP BY pool_address, pool_kind
