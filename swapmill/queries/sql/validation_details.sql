WITH facts AS ${insert_new_facts}, transactions AS (
    SELECT tx_hash, count(*) AS total, count(*) FILTER (hop_index = place) AS hits,
           string_agg(hop_index, ',' ORDER BY log_index) AS detail
    FROM (SELECT *, row_number() OVER (PARTITION BY tx_hash ORDER BY log_index) AS place FROM facts)
    GROUP BY tx_hash
), figures (section, item, total, hits, detail) AS (
    SELECT 'pool', p.pool_address,
           (SELECT count(*) FROM ${swaps} s WHERE s.pool_address = p.pool_address),
           (SELECT count(*) FROM facts f WHERE f.pool_address = p.pool_address), pool_kind
    FROM ${pool_list} p WHERE is_target
    UNION ALL SELECT 'coverage', 'price0_usd', count(*), count(*) FILTER (price0_usd > 0), NULL FROM facts
    UNION ALL SELECT 'coverage', 'price1_usd', count(*), count(*) FILTER (price1_usd > 0), NULL FROM facts
    UNION ALL SELECT 'coverage', 'gas_used', count(*), count(*) FILTER (gas_used > 0), NULL FROM facts
    UNION ALL
    SELECT 'flow_source', flow_source, count(*), count(*) FILTER (is_contract), NULL FROM facts GROUP BY 2
    UNION ALL (SELECT 'largest_tx', * FROM transactions WHERE total > 1 ORDER BY total DESC, tx_hash LIMIT 5)
    UNION ALL SELECT 'broken_tx', * FROM transactions WHERE hits < total
)
SELECT section, item, total, hits,
       ((2000 * hits + total) // nullif(2 * total, 0) * 0.1)::DECIMAL(4, 1) AS pct, detail
FROM figures
