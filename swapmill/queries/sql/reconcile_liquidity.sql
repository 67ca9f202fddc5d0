SELECT lower(hex(tx_hash)) AS tx_hash, log_index, lower(hex(pool_address)) AS pool_address,
       active_liquidity::VARCHAR AS active_liquidity, seen::VARCHAR AS seen_liquidity,
       CASE sign(seen - active_liquidity::HUGEINT)
           WHEN -1 THEN 'short' WHEN 0 THEN 'equal' WHEN 1 THEN 'excess' ELSE 'unknown'
       END AS verdict
FROM ${seen_liquidity}
