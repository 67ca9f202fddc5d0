WITH largest AS (
    SELECT (row_number() OVER (ORDER BY swap_count DESC, tx_hash))::INT AS place, tx_hash, swap_count
    FROM ${multi_hop_txs} QUALIFY place <= 5
)
SELECT place, tx_hash, swap_count, log_index, hop_index, pool_address
FROM largest JOIN ${build_swap_facts} USING (tx_hash)
