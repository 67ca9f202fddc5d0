SELECT lower(hex(pool_address)) AS pool_address,
       lower(hex(token0)) AS token0, lower(hex(token1)) AS token1, fee_bps, is_target,
       CASE WHEN hooks IS NULL THEN 'Static' ELSE 'Hooked' END AS pool_kind
FROM pools
