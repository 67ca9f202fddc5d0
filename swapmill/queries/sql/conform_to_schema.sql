WITH cells AS (
    SELECT tx_hash, log_index, '(0x|\\x)?([0-9a-fA-F]{2})*' AS id, '-?[0-9]{1,38}' AS amount,
           unnest(range(8)) AS place,
           unnest(['block_time', 'tx_hash', 'pool_address', 'token0', 'token1', 'amount0', 'amount1',
                   'trader']) AS name,
           unnest([if(block_time IS NULL, NULL, try_cast(block_time AS TIMESTAMP) IS NOT NULL),
                   tx_hash ~ id, pool_address ~ id, token0 ~ id, token1 ~ id,
                   amount0 ~ amount, amount1 ~ amount, trader ~ id]) AS fits
    FROM ${adhoc_enrich_export}
)
SELECT tx_hash, log_index,
       arg_min(name || if(fits IS NULL, ': missing', ': malformed'), place) AS reason
FROM cells WHERE fits IS NOT TRUE GROUP BY ALL
