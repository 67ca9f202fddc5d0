SELECT coalesce(day, 'all') AS period, count(*) AS swaps,
       count(*) FILTER (price0_usd > 0) AS with_price0,
       count(*) FILTER (price1_usd > 0) AS with_price1,
       count(*) FILTER (gas_used > 0) AS with_gas,
       ((2000 * with_price0 + swaps) // nullif(2 * swaps, 0) * 0.1)::DECIMAL(4, 1) AS pct_price0,
       ((2000 * with_price1 + swaps) // nullif(2 * swaps, 0) * 0.1)::DECIMAL(4, 1) AS pct_price1,
       ((2000 * with_gas + swaps) // nullif(2 * swaps, 0) * 0.1)::DECIMAL(4, 1) AS pct_gas
FROM (SELECT *, block_time::DATE::VARCHAR AS day FROM ${build_swap_facts})
GROUP BY ROLLUP (day)
