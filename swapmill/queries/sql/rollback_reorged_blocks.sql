WITH blocks AS (
    SELECT * FROM reorg_logs
    QUALIFY row_number() OVER (PARTITION BY block_number, block_hash ORDER BY delivery_id DESC) = 1
), winners AS (
    SELECT * FROM blocks WHERE NOT removed
    QUALIFY row_number() OVER (PARTITION BY block_number ORDER BY delivery_id DESC) = 1
), resulting AS (
    SELECT * FROM (
        SELECT * FROM raw_swaps ANTI JOIN reorg_logs USING (block_number)
        UNION ALL BY NAME
        SELECT * FROM reorg_logs SEMI JOIN winners USING (block_number, block_hash) WHERE NOT removed
    )
    QUALIFY row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY delivery_id DESC NULLS LAST) = 1
), facts AS (
    SELECT tx_hash, log_index, amount0::VARCHAR AS fact_amount0, amount1::VARCHAR AS fact_amount1,
           coalesce(price_usd, 0) AS price0_usd,
           (row_number() OVER (PARTITION BY tx_hash ORDER BY log_index))::INT AS hop_index, gas_used
    FROM resulting
    LEFT JOIN tx_gas USING (tx_hash)
    LEFT JOIN token_prices ON token_address = token0 AND price_date = make_timestamp(epoch_us(block_time))::DATE
    WHERE pool_address IN (SELECT pool_address FROM pools WHERE is_target)
)
SELECT lower(hex(tx_hash)) AS tx_hash, log_index, make_timestamp(epoch_us(block_time)) AS block_time,
       block_number, lower(hex(pool_address)) AS pool_address,
       lower(hex(token0)) AS token0, lower(hex(token1)) AS token1,
       amount0::VARCHAR AS amount0, amount1::VARCHAR AS amount1,
       lower(hex(sender)) AS sender, lower(hex(origin)) AS origin, lower(hex(block_hash)) AS block_hash,
       fact_amount0, fact_amount1, price0_usd, hop_index, gas_used
FROM resulting LEFT JOIN facts USING (tx_hash, log_index)
