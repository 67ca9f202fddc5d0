SELECT flow_source, hop_index, count(*) AS swaps, count(gas_used) AS swaps_with_gas,
       min(gas_used) AS min_gas, max(gas_used) AS max_gas, avg(gas_used) AS mean_gas
FROM ${build_swap_facts} GROUP BY ALL
