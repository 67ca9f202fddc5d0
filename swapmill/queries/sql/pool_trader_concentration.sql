WITH shares AS (
    SELECT pool_address, sender, volume / nullif(sum(volume) OVER (PARTITION BY pool_address), 0) AS share,
           row_number() OVER (PARTITION BY pool_address ORDER BY volume DESC, sender) AS place
    FROM (SELECT pool_address, sender, sum(abs(amount0)) AS volume FROM ${swaps} GROUP BY ALL)
)
SELECT pool_address, count(*) AS traders, arg_min(sender, place) AS top_trader, max(share) AS top_share,
       sum(share) FILTER (place <= 5) AS top5_share, sum(share * share) AS concentration
FROM shares WHERE share IS NOT NULL GROUP BY pool_address
