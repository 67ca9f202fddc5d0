SELECT tx_hash, count(*) AS swap_count, count(DISTINCT pool_address) AS pool_count,
       min(block_time) AS block_time
FROM ${target_swaps} GROUP BY tx_hash HAVING swap_count > 1
