SELECT block_date, pool_address, count(*) AS swaps, count(gas_used) AS swaps_with_gas,
       coalesce(sum(gas_used / legs), 0) AS gas_share,
       coalesce(sum(gas_used::DOUBLE * gas_price / 1e18 / legs), 0) AS fee_share
FROM (SELECT *, count(*) OVER (PARTITION BY tx_hash) AS legs FROM ${swaps})
LEFT JOIN ${gas} USING (tx_hash) GROUP BY ALL
