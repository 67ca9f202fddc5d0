WITH kept AS (
    SELECT *, [regexp_replace(lower(id), '^(0x|\\x)', '')
               FOR id IN [tx_hash, token0, token1, sender]] AS ids
    FROM ${read_swaps_json}
    WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ids[1], log_index ORDER BY response_id, item_no) = 1
)
SELECT block_time, kept.tx_hash, log_index, pool_address, token0, token1, amount0, amount1,
       coalesce(t0.base_price_usd, 0) AS price0_usd, coalesce(t1.base_price_usd, 0) AS price1_usd,
       lower(sender) AS trader, coalesce(l.is_contract, false) AS is_contract,
       coalesce(l.flow_source, 'Other') AS flow_source,
       (row_number() OVER (PARTITION BY ids[1] ORDER BY log_index))::INT AS hop_index,
       coalesce(g.gas_used, 0) AS gas_used
FROM kept
LEFT JOIN ${gas} g ON g.tx_hash = ids[1]
LEFT JOIN ${token_list} t0 ON t0.address = ids[2]
LEFT JOIN ${token_list} t1 ON t1.address = ids[3]
LEFT JOIN ${read_labels_csv} l ON l.address = ids[4]
