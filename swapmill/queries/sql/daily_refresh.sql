SELECT f.* REPLACE (
    if(block_time::DATE BETWEEN '2024-01-02' AND '2024-01-31', price0_usd, 0) AS price0_usd,
    if(block_time::DATE BETWEEN '2024-01-02' AND '2024-01-31', price1_usd, 0) AS price1_usd,
    coalesce(l.is_contract, false) AS is_contract,
    coalesce(l.flow_source, 'Other') AS flow_source,
    g.gas_used AS gas_used
)
FROM ${build_swap_facts} f
LEFT JOIN ${mark_contracts} l ON l.address = f.trader
LEFT JOIN ${backfill_gas} g ON g.tx_hash = f.tx_hash
