WITH first_run AS (
    SELECT tx_hash, log_index, true AS early,
           row_number() OVER (PARTITION BY tx_hash ORDER BY log_index) AS hop,
           if(g.created_at < '2024-01-16 02:00:00', g.gas_used, NULL) AS gas
    FROM ${target_swaps} s LEFT JOIN ${gas} g USING (tx_hash)
    WHERE s.created_at < '2024-01-16 02:00:00'
)
SELECT f.* REPLACE (coalesce(hop, hop_index)::INT AS hop_index, if(early, gas, gas_used) AS gas_used),
       if(early, TIMESTAMP '2024-01-16 02:00:00', TIMESTAMP '2024-01-31 02:00:00') AS created_at
FROM ${build_swap_facts} f LEFT JOIN first_run USING (tx_hash, log_index)
