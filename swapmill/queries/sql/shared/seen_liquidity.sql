-- Each swap's state with the liquidity of the funded positions that were in range.
SELECT s.*, make_timestamp(epoch_us(s.block_time))::DATE AS block_date,
       coalesce(sum(c.liquidity_delta::HUGEINT), 0) AS seen
FROM swap_states s
LEFT JOIN (SELECT * FROM ${position_changes} WHERE funded) c
  ON c.pool_address = s.pool_address AND tick_lower <= s.tick AND s.tick < tick_upper
 AND (c.block_number, c.log_index, c.tx_hash) <= (s.block_number, s.log_index, s.tx_hash)
GROUP BY ALL
