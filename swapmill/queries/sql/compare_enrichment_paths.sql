WITH pairs AS (
    SELECT a, b, a.hop_index IS NOT NULL AND b.hop_index IS NOT NULL AS in_both
    FROM ${build_swap_facts} a FULL JOIN ${adhoc_enrich_export} b
      ON a.log_index = b.log_index AND a.tx_hash = regexp_replace(lower(b.tx_hash), '^(0x|\\x)', '')
), counts AS (
    SELECT count(*) FILTER (in_both) AS matched,
           count(*) FILTER (b.hop_index IS NULL) AS only_scheduled,
           count(*) FILTER (a.hop_index IS NULL) AS only_manual,
           count(*) FILTER (a.price0_usd <> b.price0_usd) AS price0_usd,
           count(*) FILTER (a.price1_usd <> b.price1_usd) AS price1_usd,
           count(*) FILTER (a.is_contract <> b.is_contract) AS is_contract,
           count(*) FILTER (a.flow_source <> b.flow_source) AS flow_source,
           count(*) FILTER (a.hop_index <> b.hop_index) AS hop_index,
           count(*) FILTER (in_both AND a.gas_used IS DISTINCT FROM b.gas_used) AS gas_used
    FROM pairs
)
UNPIVOT counts ON COLUMNS(*) INTO NAME aspect VALUE swaps
