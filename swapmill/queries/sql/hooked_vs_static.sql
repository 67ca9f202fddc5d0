SELECT *, volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY block_date, token0, token1), 0)
              AS volume_share
FROM (
    SELECT block_date, token0, token1, pool_kind, count(*) AS swaps, count(DISTINCT sender) AS traders,
           count(*) FILTER (flow_source = 'Aggregator') AS aggregator_swaps,
           sum(s.volume_usd) AS volume_usd, coalesce(sum(s.volume_usd * fee_bps / 10000), 0) AS fee_usd
    FROM ${target_swaps} s GROUP BY ALL
)
