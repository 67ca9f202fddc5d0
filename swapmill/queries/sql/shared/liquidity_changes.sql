SELECT * FROM (
    SELECT block_time, block_number, tx_hash, log_index, pool_address,
           lower(right(args ->> 'sender', 40)) AS provider,
           try_cast(args ->> 'tickLower' AS INT) AS tick_lower,
           try_cast(args ->> 'tickUpper' AS INT) AS tick_upper,
           try_cast(args ->> 'liquidityDelta' AS HUGEINT) AS delta
    FROM ${events}
    WHERE event_name = 'ModifyLiquidity' AND pool_address IS NOT NULL
      AND regexp_full_match(args ->> 'sender', '0x[0-9a-fA-F]{40}')
      AND json_type(args, 'tickLower') LIKE '%BIGINT' AND json_type(args, 'tickUpper') LIKE '%BIGINT'
      AND regexp_full_match(args ->> 'liquidityDelta', '-?[0-9]{1,38}')
) WHERE tick_lower < tick_upper
