SELECT tx_hash, log_index, stored.hop_index AS old_hop_index, fresh.hop_index AS new_hop_index,
       stored.gas_used AS old_gas_used, g.gas_used AS new_gas_used
FROM ${insert_new_facts} stored
JOIN ${build_swap_facts} fresh USING (tx_hash, log_index)
LEFT JOIN ${backfill_gas} g USING (tx_hash)
WHERE old_hop_index <> new_hop_index OR old_gas_used IS DISTINCT FROM new_gas_used
