WITH legs AS (
    SELECT block_number, pool_address, tx_hash, log_index, origin, amount0 > 0 AS direction
    FROM ${swaps} WHERE rate IS NOT NULL
), fronts AS (
    SELECT *, lead(legs) OVER (
        PARTITION BY block_number, pool_address, origin ORDER BY log_index, tx_hash) AS back
    FROM legs WHERE origin IS NOT NULL
)
SELECT v.tx_hash, v.log_index, f.tx_hash AS front_tx_hash, f.log_index AS front_log_index,
       f.back.tx_hash AS back_tx_hash, f.back.log_index AS back_log_index, f.origin AS attacker,
       pool_address, block_number
FROM fronts f JOIN legs v USING (block_number, pool_address, direction)
WHERE f.back.direction <> f.direction AND f.back.tx_hash <> f.tx_hash
  AND v.log_index > f.log_index AND v.log_index < f.back.log_index
  AND v.origin IS DISTINCT FROM f.origin
