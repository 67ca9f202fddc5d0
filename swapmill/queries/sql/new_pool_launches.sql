WITH launches AS (
    SELECT pool_address, lower(right(args ->> 'token0', 40)) AS token0,
           lower(right(args ->> 'token1', 40)) AS token1,
           CASE WHEN json_type(args, 'feeBps') LIKE '%BIGINT'
                THEN try_cast(args ->> 'feeBps' AS INT) END AS fee_bps,
           (args ->> 'hooks') IS NOT NULL AS hooked,
           pool_address IN (SELECT pool_address FROM ${pool_list}) AS listed,
           block_time AS launched_at
    FROM ${events}
    WHERE event_name = 'Initialize' AND pool_address IS NOT NULL
      AND regexp_full_match(args ->> 'token0', '0x[0-9a-fA-F]{40}')
      AND regexp_full_match(args ->> 'token1', '0x[0-9a-fA-F]{40}')
    QUALIFY row_number() OVER (PARTITION BY pool_address ORDER BY block_number, log_index, tx_hash) = 1
)
SELECT l.*, min(s.block_time) AS first_swap_at,
       count(*) FILTER (s.block_time < launched_at + INTERVAL 24 HOURS) AS first_day_swaps
FROM launches l LEFT JOIN ${swaps} s ON s.pool_address = l.pool_address AND s.block_time >= launched_at
GROUP BY ALL
