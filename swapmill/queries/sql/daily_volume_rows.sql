SELECT pool_address, amount0, amount1, price0_usd, price1_usd
FROM ${build_swap_facts} WHERE block_time >= '2024-01-16'
