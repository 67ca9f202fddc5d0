SELECT *, count(*) OVER stratum AS stratum_txs, stratum_txs / least(stratum_txs, 5) AS weight
FROM (SELECT block_date, pool_address, tx_hash, count(*) AS swaps FROM ${target_swaps} GROUP BY ALL)
WINDOW stratum AS (PARTITION BY block_date, pool_address)
QUALIFY row_number() OVER (stratum ORDER BY tx_hash) <= 5
