SELECT tx_hash, count(*) AS swap_count,
       count(*) FILTER (stored.hop_index <> fresh.hop_index) AS wrong_hops,
       string_agg(stored.hop_index, ',' ORDER BY log_index) AS stored_hops
FROM ${insert_new_facts} stored JOIN ${build_swap_facts} fresh USING (tx_hash, log_index)
GROUP BY tx_hash HAVING wrong_hops > 0
