-- Raw swaps with hex ids, plain UTC times, 128-bit amounts, and a rate if they are two-sided.
SELECT make_timestamp(epoch_us(s.block_time)) AS block_time,
       make_timestamp(epoch_us(s.block_time))::DATE AS block_date,
       block_number, lower(hex(tx_hash)) AS tx_hash, log_index,
       lower(hex(pool_address)) AS pool_address,
       lower(hex(token0)) AS token0, lower(hex(token1)) AS token1,
       amount0::HUGEINT AS amount0, amount1::HUGEINT AS amount1,
       lower(hex(sender)) AS sender, lower(hex(origin)) AS origin,
       make_timestamp(epoch_us(created_at)) AS created_at,
       CASE WHEN sign(s.amount0) * sign(s.amount1) < 0
            THEN abs(s.amount1::DOUBLE / s.amount0::DOUBLE) END AS rate
FROM raw_swaps s
