SELECT flow_source, count(*) AS swaps, count(*) FILTER (is_contract) AS contract_swaps,
       (row_number() OVER (ORDER BY count(*) DESC, flow_source))::INT AS place
FROM ${target_swaps} GROUP BY flow_source
