-- The changes to real tick ranges, each once, and whether their position is funded.
SELECT *, min(held) OVER (PARTITION BY pool_address, provider, tick_lower, tick_upper) >= 0 AS funded
FROM (
    SELECT *, make_timestamp(epoch_us(block_time))::DATE AS block_date,
           sum(liquidity_delta::HUGEINT) OVER (
               PARTITION BY pool_address, provider, tick_lower, tick_upper
               ORDER BY block_number, log_index, tx_hash
           ) AS held
    FROM (SELECT DISTINCT * FROM liquidity_changes)
    WHERE -887272 <= tick_lower AND tick_lower < tick_upper AND tick_upper <= 887272
)
