WITH flags AS (
    SELECT p.token0 IS NULL AS unlisted_pool,
           coalesce(p.token0 <> s.token0 OR p.token1 <> s.token1, false) AS pair_mismatch,
           s.token0 NOT IN (SELECT address FROM ${token_list})
               OR s.token1 NOT IN (SELECT address FROM ${token_list}) AS unknown_token,
           rate IS NULL AS one_sided,
           tx_hash NOT IN (SELECT tx_hash FROM ${gas}) AS no_gas,
           count(DISTINCT block_number) OVER (PARTITION BY tx_hash) > 1 AS split_tx
    FROM ${swaps} s LEFT JOIN ${pool_list} p USING (pool_address)
), counts AS (SELECT count(*) AS checked, count(nullif(COLUMNS(*), false)) FROM flags)
SELECT rule_name, checked, failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (checked)) INTO NAME rule_name VALUE failed)
UNION ALL
SELECT 'orphan_gas', count(*), count(*) FILTER (tx_hash NOT IN (SELECT tx_hash FROM raw_swaps))
FROM tx_gas
UNION ALL
SELECT 'unused_label', count(*), count(*) FILTER (address NOT IN (SELECT sender FROM raw_swaps))
FROM address_labels
